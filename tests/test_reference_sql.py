"""Every job that has reference SQL beside its code returns the same rows as DuckDB."""

import pytest

from lectern import jobs
from tests.oracle import SQL_DIR, assert_same_rows, duckdb_rows

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, data_root, name, folder):
    data_dir = f"{data_root}/{folder}"
    got = getattr(jobs, name)(spark, data_dir).collect()
    assert_same_rows(got, duckdb_rows((SQL_DIR / f"{name}.sql").read_text(), data_dir))


def test_every_sql_file_names_a_job():
    assert all(callable(getattr(jobs, n, None)) for n in NAMES)
