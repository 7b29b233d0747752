"""Whole-column type inference for text extracts, and typed reading.

A column of one batch gets a type only if every non-NULL value (trimmed of
spaces) fits it: BIGINT (an optionally signed integer), else DOUBLE (a
decimal number with an optional exponent), else TIMESTAMP_NTZ (``yyyy-MM-dd``
optionally followed by `` HH:mm:ss`` or ``THH:mm:ss`` and a ``+hh:mm``
offset), else STRING. A column with no value stays STRING.

All candidates are counted in one aggregation per batch; nothing is collected
per value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.numbers import DECIMAL_TEXT, PLAIN_INTEGER_TEXT, text_to_long

ISO_TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\+[0-9]{2}:[0-9]{2})?)?$"
ISO_DATETIME_TEXT = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\+[0-9]{2}:[0-9]{2})?$"
DAY_FIRST_TEXT = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

TYPE_ORDER = ("BIGINT", "DOUBLE", "TIMESTAMP_NTZ")


def _iso_wall_clock(text: Column) -> Column:
    """Wall clock of ISO text, the offset dropped; NULL when not a valid time."""
    date_part = F.regexp_extract(text, r"^([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)
    time_part = F.regexp_extract(text, r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})", 1)
    joined = F.when(time_part == "", date_part).otherwise(F.concat_ws(" ", date_part, time_part))
    return joined.try_cast("timestamp_ntz")


def candidate_checks(value: Column) -> dict[str, Column]:
    """Per candidate type, whether a trimmed non-NULL value fits it."""
    t = F.trim(value)
    return {
        "BIGINT": t.rlike(PLAIN_INTEGER_TEXT),
        "DOUBLE": t.rlike(DECIMAL_TEXT),
        "TIMESTAMP_NTZ": t.rlike(ISO_TIME_TEXT) & _iso_wall_clock(t).isNotNull(),
    }


def infer_types(batches: DataFrame, batch_col: str, columns: Sequence[str]) -> DataFrame:
    """Per batch and column: ``inferred_type``, ``non_null`` and ``nulls``."""
    aggs = []
    for c in columns:
        aggs.append(F.count(c).alias(f"{c}__n"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        for tname, ok in candidate_checks(F.col(c)).items():
            aggs.append(F.count_if(F.col(c).isNotNull() & ok).alias(f"{c}__{tname}"))
    counted = batches.groupBy(batch_col).agg(*aggs)
    rows = []
    for pos, c in enumerate(columns, start=1):
        n = F.col(f"{c}__n")
        kind = F.when(n == 0, F.lit("STRING"))
        for tname in TYPE_ORDER:
            kind = kind.when(F.col(f"{c}__{tname}") == n, F.lit(tname))
        kind = kind.otherwise(F.lit("STRING"))
        rows.append(F.struct(F.lit(c).alias("column_name"), F.lit(pos).cast("long").alias("position"),
                             kind.alias("inferred_type"), n.alias("non_null"),
                             F.col(f"{c}__nulls").alias("nulls")))
    return counted.select(batch_col, F.explode(F.array(*rows)).alias("_c")).select(batch_col, "_c.*")


def text_to_wall_clock(text: Column) -> Column:
    """TIMESTAMP_NTZ from ``yyyy-MM-dd HH:mm:ss`` (space or ``T``, a trailing
    ``+hh:mm`` ignored, the written wall clock kept) or ``dd/MM/yyyy HH:mm``;
    other text gives NULL."""
    t = F.trim(text)
    iso = F.concat_ws(" ", F.regexp_extract(t, ISO_DATETIME_TEXT, 1), F.regexp_extract(t, ISO_DATETIME_TEXT, 2))
    day_first = F.concat(F.regexp_extract(t, DAY_FIRST_TEXT, 3), F.lit("-"),
                         F.regexp_extract(t, DAY_FIRST_TEXT, 2), F.lit("-"),
                         F.regexp_extract(t, DAY_FIRST_TEXT, 1), F.lit(" "),
                         F.regexp_extract(t, DAY_FIRST_TEXT, 4), F.lit(":"),
                         F.regexp_extract(t, DAY_FIRST_TEXT, 5), F.lit(":00"))
    return (F.when(t.rlike(ISO_DATETIME_TEXT), iso.try_cast("timestamp_ntz"))
            .when(t.rlike(DAY_FIRST_TEXT), day_first.try_cast("timestamp_ntz")))


def type_as_source(df: DataFrame, integer_cols: Sequence[str], time_cols: Sequence[str]) -> DataFrame:
    """Read text columns as the source types them; unreadable values become NULL."""
    out = df
    for c in integer_cols:
        out = out.withColumn(c, text_to_long(F.col(c)))
    for c in time_cols:
        out = out.withColumn(c, text_to_wall_clock(F.col(c)))
    return out


def with_raw(df: DataFrame, integer_cols: Sequence[str], time_cols: Sequence[str]) -> DataFrame:
    """Typed columns as the source types them, with the text kept beside each
    typed column as ``_raw_<name>`` so failed reads can be spotted."""
    raw = [F.col(c).alias(f"_raw_{c}") for c in (*integer_cols, *time_cols)]
    return type_as_source(df.select("*", *raw), integer_cols, time_cols)


def failed_columns(typed_cols: Sequence[str]) -> Column:
    """Names of the columns whose text was present but did not read (an array)."""
    return F.array_compact(F.array(*[
        F.when(F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull(), F.lit(c)) for c in typed_cols]))
