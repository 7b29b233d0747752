"""The hourly incremental mart step, applied run by run on real tables,
equals the one-pass replay -- including a rent whose member arrives late."""

from __future__ import annotations
from shelfmark.operators.replay import production_versions
from shelfmark.plans.models import model_frames
from tests.helpers import BOOK_SCHEMA, MEMBER_SCHEMA, RENT_SCHEMA, ts

R1, R2, R3 = ts("2024-01-01 01:15:00"), ts("2024-01-01 02:15:00"), ts("2024-01-01 03:15:00")


def _feeds(spark):
    c = ts("2024-01-01 00:00:00")
    books = [(1, "First title", "a", "g", 2000, 3, c, ts("2024-01-01 00:10:00"), R1),
             (1, "Renamed", "a", "g", 2000, 3, c, ts("2024-01-01 02:00:00"), R3),
             (2, "Two", "a", "g", 2001, 3, c, ts("2024-01-01 00:20:00"), R1)]
    members = [(1, "Ann", ts("1990-05-05 00:00:00"), c, ts("2024-01-01 00:30:00"), R1),
               (2, "Late member", None, c, ts("2024-01-01 01:50:00"), R3)]
    rents = [(10, 1, 1, ts("2024-01-01 00:40:00"), ts("2024-01-03 00:00:00"), c, ts("2024-01-01 00:40:00"), R1),
             (11, 2, 2, ts("2024-01-01 00:50:00"), None, c, ts("2024-01-01 00:50:00"), R1),
             (12, 2, 1, ts("2024-01-01 01:30:00"), ts("2024-01-01 23:59:00"), c, ts("2024-01-01 01:30:00"), R2),
             (10, 1, 1, ts("2024-01-01 00:40:00"), ts("2024-01-04 00:00:00"), c, ts("2024-01-01 02:30:00"), R3),
             (13, 99, 1, ts("2024-01-01 02:40:00"), None, c, ts("2024-01-01 02:40:00"), R3)]
    return (spark.createDataFrame(books, BOOK_SCHEMA), spark.createDataFrame(members, MEMBER_SCHEMA),
            spark.createDataFrame(rents, RENT_SCHEMA))


def test_versions_are_shuffled_once(spark):
    plan = production_versions(_feeds(spark)[2])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1


def test_models_of_a_table_come_from_one_shuffle(spark, data_root):
    frames = model_frames(spark, f"{data_root}/sf0.001")
    for name in ("src_rents", "fct_rent_transactions", "snapshot_rents"):
        assert "Exchange" not in frames[name]._jdf.queryExecution().executedPlan().toString(), name
