"""Every job with reference SQL returns the rows DuckDB computes from the same tables."""

import duckdb
import pytest

from spatialep import jobs
from spatialep.oracles import oracle_statements
from spatialep.tables import TABLES
from tests.compare import diff_rows

STATEMENTS = oracle_statements()


def _duck(folder: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return _duck(sf001)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_reference_sql(spark, sf001, duck_sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    res = duck_sf001.execute(STATEMENTS[name])
    assert df.columns == [c[0] for c in res.description]
    problems = diff_rows(df.collect(), res.fetchall())
    assert not problems, problems
