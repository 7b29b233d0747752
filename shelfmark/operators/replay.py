"""Production tables and their version history from a staged change feed.

After each run, production takes, per staged key, the newest row staged in
that run. A row stages only above every cursor staged before, so a key's rows
staged in a later run are strictly newer than those of any earlier run. Hence:

* production after the last run is the newest staged row per key, and
* each (key, run that staged it) is one production version, live from that
  run until the next run that staged the key.

Both follow from one pass over the staged rows, with no loop over runs.
Versions per key are bounded by the number of runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.operators.state import newest_per_key


def production_state(staged: DataFrame, key: str = "id", cursor: str = "updated_at",
                     run_col: str = "extracted_at") -> DataFrame:
    """Production after the last run: newest staged row per key, without the run column."""
    return newest_per_key(staged, key, (cursor, run_col)).drop(run_col)


def production_versions(staged: DataFrame, key: str = "id", cursor: str = "updated_at",
                        run_col: str = "extracted_at") -> DataFrame:
    """One row per production version: the newest staged row of each (key, run),
    with ``run_from`` (the run that wrote it) and ``run_to`` (the next run that
    replaced it, NULL while current)."""
    # In this order the last row of a run is its newest, and the row after it, if any, opens the next
    # version: one pass over a key's rows tells both, so they are shuffled once.
    rest = [c for c in staged.columns if c not in (key, run_col, cursor)]
    following = F.lead(run_col).over(Window.partitionBy(key).orderBy(run_col, cursor, *rest))
    return (staged.withColumn("run_to", following).where(F.col("run_to").isNull() | (F.col("run_to") != F.col(run_col)))
            .withColumnRenamed(run_col, "run_from"))


def version_as_of(versions: DataFrame, key: str, probe: DataFrame, probe_key: str,
                  probe_run: str, prefix: str) -> DataFrame:
    """Join each probe row to the version of ``versions`` live at ``probe_run``.

    An equi-join on the key with a range condition on the run; a key has at
    most one version per run, so each probe row matches at most one version.
    Versions' columns come back prefixed with ``prefix``.
    """
    v = versions.select(*[F.col(c).alias(prefix + c) for c in versions.columns])
    cond = ((F.col(probe_key) == F.col(prefix + key))
            & (F.col(prefix + "run_from") <= F.col(probe_run))
            & (F.col(prefix + "run_to").isNull() | (F.col(probe_run) < F.col(prefix + "run_to"))))
    return probe.join(v, cond, "inner")
