"""Every job that ships reference SQL returns the same rows as that SQL on DuckDB."""

from __future__ import annotations

import os

import pytest

from podwatch import jobs
from podwatch.sql import reference_sql

from .compare import assert_same_rows, duck
from .conftest import data_root

ORDERED = {"pod_status_table", "cpu_outliers"}


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables = f"{data_root()}/{scale}"
    if not os.path.isdir(tables):
        pytest.skip(f"no {scale} tables")
    cols, expected = duck(tables, reference_sql()[name])
    df = getattr(jobs, name)(spark, tables)
    assert df.columns == cols, f"columns {df.columns} != {cols}"
    assert_same_rows(df.collect(), expected, cols, ordered=name in ORDERED)
