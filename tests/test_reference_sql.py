"""Each job's rows equal those of its reference SQL on tables with NULLs and repeats.

The SQL of a job is the constant named after it, beside the code that computes it.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from conftest import data_dir, multiset
from worksmith import jobs
from worksmith.operators import profiles
from worksmith.plans import drift, grouping, histories, works

SQL = {
    name.removesuffix("_SQL").lower(): text
    for module in (works, profiles, drift, grouping, histories, jobs)
    for name, text in vars(module).items()
    if name.endswith("_SQL") and callable(getattr(jobs, name.removesuffix("_SQL").lower(), None))
}


def plain(rows):
    return multiset([tuple(v) if isinstance(v, list) else round(v, 9) if isinstance(v, float) else v for v in row] for row in rows)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_its_sql(spark, name):
    folder = data_dir("odd")
    with duckdb.connect() as con:
        for file in os.listdir(folder):
            con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{folder}/{file}')")
        expected = con.execute(SQL[name]).fetchall()
    assert plain(getattr(jobs, name)(spark, folder).collect()) == plain(expected)
