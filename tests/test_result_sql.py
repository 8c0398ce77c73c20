"""Each job with result SQL equals that SQL run by DuckDB over the same tables."""

import pytest

from compare import diff, duck, duck_rows, spark_rows
from eventide.catalog import JOBS
from eventide.plans import result_sql, result_sql_names

NAMES = result_sql_names()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_result_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    got = spark_rows(JOBS[name](spark, data_dir))
    want = duck_rows(duck(data_dir), result_sql(name))
    assert got == want, diff(got, want)


def test_every_result_sql_names_a_job():
    assert set(NAMES) <= set(JOBS)
