"""Every job with stated SQL returns exactly the rows the SQL returns.

Runs at sf0.001 and on the odd tables (nulls, repeated rows and keys).
Instants are compared in UTC.
"""

from __future__ import annotations

import os

import pytest

from shelfmark.plans import sql_for
from tests.compare import diff, duck
from tests.registry import JOBS

NAMES = [n for n in JOBS if sql_for(n) is not None]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, data_root, name, scale):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        data_dir = os.path.join(os.path.dirname(data_root.rstrip("/")), scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    df = JOBS[name](spark, data_dir)
    cols, expected = duck(data_dir, sql_for(name))
    assert df.columns == cols
    got = [tuple(r) for r in df.collect()]
    extra, missing = diff(got, expected)
    assert not extra and not missing, (
        f"{name}: {sum(extra.values())} extra, {sum(missing.values())} missing; "
        f"extra e.g. {list(extra)[:2]}; missing e.g. {list(missing)[:2]}")
