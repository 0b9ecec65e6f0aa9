"""Every query with DuckDB SQL beside its code gives the same rows as that SQL."""

import os

import pytest

from tablewright.jobs import JOBS
from tests.oracle import normalise, oracle_rows, sql_files

SQL = sql_files()


def test_every_sql_names_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_query_matches_sql(spark, data_root, tables, name):
    folder = os.path.join(data_root, tables)
    result = JOBS[name](spark, folder)
    got = [tuple(r) for r in result.collect()]
    want = oracle_rows(folder, SQL[name].read_text())
    assert len(got) == len(want), f"{name}: {len(got)} rows, SQL gives {len(want)}"
    assert len(result.columns) == len(want[0]) if want else True
    assert normalise(got) == normalise(want)
