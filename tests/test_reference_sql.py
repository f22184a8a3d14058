"""Queries against their reference SQL, run by DuckDB over the same landing tables."""

import duckdb
import pytest

import matchday.plans.batch as batch
from matchday.plans.oracles import reference_sql

TABLES = ["fixture_calls", "standing_calls", "squad_calls", "player_calls", "tracked_teams", "competitions"]
ORDERED = {"group_standings", "team_stats", "top_scorers"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}" if request.param != "odd" else f"{data_dir}/odd"


@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_matches_reference_sql(spark, folder, name):
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"create view {table} as select * from read_parquet('{folder}/{table}.parquet')")
    expected = [tuple(r) for r in con.sql(reference_sql()[name]).fetchall()]
    got = [tuple(r) for r in getattr(batch, name)(spark, folder).collect()]
    if name in ORDERED:
        assert got == expected
    else:
        assert sorted(got, key=repr) == sorted(expected, key=repr)
