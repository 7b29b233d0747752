"""CSV extract folders: a header, every value quoted, text kept exactly.

Spark's CSV writer trims white space and leaves line breaks to the reader by
default; these options keep leading, trailing and doubled spaces, commas,
quotes, line breaks and non-ASCII text, and keep times to the microsecond.
NULL is written as ``\\N``, so that an empty text stays one; text that starts with a
backslash gets a second one, which reading takes off again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "emptyValue": "",
    "encoding": "UTF-8",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}

READ_OPTIONS = {**CSV_OPTIONS, "mode": "FAILFAST"}


def _texts(df: DataFrame, change) -> DataFrame:
    """``df`` with ``change`` applied to text values that start with a backslash."""
    return df.select(*[F.when(F.col(c).startswith("\\"), change(F.col(c))).otherwise(F.col(c)).alias(c)
                       if kind == "string" else F.col(c) for c, kind in df.dtypes])


def write_extract(df: DataFrame, path: str) -> None:
    """Write ``df`` as a CSV extract folder, replacing the previous extract."""
    _texts(df, lambda text: F.concat(F.lit("\\"), text)).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_extract(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a CSV extract folder with a declared schema."""
    return _texts(spark.read.options(**READ_OPTIONS).schema(schema).csv(path), lambda text: F.substr(text, F.lit(2)))
