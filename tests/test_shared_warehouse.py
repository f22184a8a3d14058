"""The daily job and the streams take turns on one warehouse; calls are made up for the test."""

import datetime as dt
import shutil

import pytest

from matchday.functions.json import envelope
from matchday.operators.validate import check_calls, rejected_calls
from matchday.plans.jobs import load_feed, raw_store
from matchday.operators.goals import goal_timeline as timeline
from matchday.plans.streams import goal_timeline_stream, shared_warehouse_refresh
from matchday.schemas import LANDING
from matchday.sources.store import VersionedTable
from matchday.streaming.jobs import goal_marks, live_scoreboard_stream, store_stream, top_scorers_stream
from matchday.streaming.jobs import goal_timeline_stream as goal_stream
from tests.conftest import body
from tests.plain import calls, finished, goal_timeline

DAY = dt.datetime(2022, 10, 1)


def call(poll, *ids):
    return (poll, 1, 2022, DAY + dt.timedelta(minutes=poll), body(*[{"fixture": {"id": i}} for i in ids]))


def test_a_stream_keeps_what_batch_loads_stored(spark, landing, tmp_path):
    out = str(tmp_path / "out")
    store = raw_store(out, "fixtures")
    schema = "poll_id long, league int, season int, fetched_at timestamp_ntz, body string"
    for poll, ids in ((1, (1, 2)), (2, (3,)), (3, (4,))):
        load_feed(spark, spark.createDataFrame([call(poll, *ids)], schema), "fixtures", store)
    landing.write("fixtures", [call(9, 5, 1)])
    store_stream(spark, "fixtures", f"{landing.root}/fixture_calls.parquet", out, trigger={"availableNow": True}).awaitTermination()
    load_feed(spark, spark.createDataFrame([call(10, 6)], schema), "fixtures", store)
    found = {r.fixture_id: r.poll_id for r in store.read(spark).collect()}
    assert found == {1: 9, 2: 1, 3: 2, 4: 3, 5: 9, 6: 10}


def test_bodies_must_be_one_object_with_ids_in_range(spark):
    bodies = ['{"response":[]} junk', '{"response":[]}{"response":[]}', "{'response':[]}", '{"response":[{"fixture":{"id":3000000000}}]}', '{"response":[]}', "[]", '{"a":1}']
    calls = spark.createDataFrame([(i, DAY, b) for i, b in enumerate(bodies)], "poll_id long, fetched_at timestamp_ntz, body string")
    found = {r.poll_id: r.reason for r in rejected_calls(check_calls(calls, "fixtures")).collect()}
    assert found == {0: "bad_json", 1: "bad_json", 2: "bad_json", 3: "missing_id", 5: "bad_json", 6: "no_response"}
    assert calls.where("poll_id = 4").select(envelope(calls.body).alias("e")).select("e.response").first()[0] == []


def stream(start, landing, feed, out, **more):
    table = {"fixtures": "fixture_calls", "players": "player_calls"}[feed]
    start(spark=landing.spark, source=f"{landing.root}/{table}.parquet", out_dir=out, trigger={"availableNow": True}, **more).awaitTermination()


def test_derived_streams_keep_what_batch_loads_stored(spark, landing, tmp_path):
    """Scoreboard and scorers, on a warehouse that a batch load has filled before."""
    out = str(tmp_path / "out")
    load_feed(spark, spark.createDataFrame([call(1, 1, 2)], LANDING["fixtures"]), "fixtures", raw_store(out, "fixtures"))
    landing.write("fixtures", [call(2, 3)])
    stream(live_scoreboard_stream, landing, "fixtures", out)
    assert sorted(r.fixture_id for r in raw_store(out, "fixtures").read(spark).collect()) == [1, 2, 3]

    def scored(poll, player, goals):
        doc = {"player": {"id": player, "name": f"P{player}"}, "statistics": [{"goals": {"total": goals}}]}
        return (poll, 7, 2022, 1, DAY, body(doc))

    load_feed(spark, spark.createDataFrame([scored(1, 1, 4)], LANDING["players"]), "players", raw_store(out, "players"))
    landing.write("players", [scored(2, 3, 2)])
    stream(top_scorers_stream, landing, "players", out)
    scorers = lambda: [(r.name, r.total_goals) for r in VersionedTable(f"{out}/top_scorers", "name string, total_goals bigint").read(spark).orderBy("name").collect()]
    assert sorted(r.player_id for r in raw_store(out, "players").read(spark).collect()) == [1, 3]
    assert scorers() == [("P1", 4), ("P3", 2)]
    shutil.rmtree(f"{out}/_checkpoints")  # a lost checkpoint replays every call
    stream(top_scorers_stream, landing, "players", out)
    assert scorers() == [("P1", 4), ("P3", 2)]


def test_a_poll_writes_only_its_own_fixtures(spark, tmp_path):
    store = raw_store(str(tmp_path), "fixtures")
    load_feed(spark, spark.createDataFrame([call(1, *range(1, 50))], LANDING["fixtures"]), "fixtures", store)
    load_feed(spark, spark.createDataFrame([call(2, 7)], LANDING["fixtures"]), "fixtures", store, fold=False)
    assert [r.fixture_id for r in store.parts.read(spark).collect()] == [7]
    assert store.base.versions(spark) == [1] and store.read(spark).count() == 49
    store.parts_per_base = 3
    for poll in (3, 4):
        load_feed(spark, spark.createDataFrame([call(poll, 8)], LANDING["fixtures"]), "fixtures", store, fold=False)
    assert store.base.versions(spark) == [1, 4]  # folded after three additions
    assert {r.fixture_id: r.poll_id for r in store.read(spark).where("poll_id > 1").collect()} == {7: 2, 8: 4}


@pytest.mark.parametrize("split", [dt.datetime(2022, 10, 20), dt.datetime(2023, 1, 1)])
def test_jobs_that_take_turns_store_what_one_job_would(spark, data_dir, tmp_path, split):
    folder, out = f"{data_dir}/odd", str(tmp_path / "out")
    found = shared_warehouse_refresh(spark, folder, out, split)
    expected = stored(folder)
    assert sorted(map(tuple, found.collect())) == expected
    reports = {name: VersionedTable(f"{out}/{name}", f"{column} string").read(spark).count() for name, column in
               (("match_results", "result"), ("knockout_results", "result"), ("group_standings", "group_name"), ("top_scorers", "name"), ("team_stats", "team_name"))}
    assert reports["match_results"] == sum(finished(d) for d in latest_fixtures(folder).values()) and all(reports.values())
    shutil.rmtree(f"{out}/_checkpoints")
    assert sorted(map(tuple, shared_warehouse_refresh(spark, folder, out, split).collect())) == expected


def fixture_polls(folder):
    return sorted(calls(folder, "fixtures") + calls(folder, "fixtures", "live_calls"), key=lambda c: c["poll_id"])


def latest_fixtures(folder):
    return {doc["fixture"]["id"]: doc for c in fixture_polls(folder) for doc in c["docs"]}


def stored(folder):
    """table_name, poll_id, seq and fetched_at of every document that loading all calls at once would store."""
    fixtures, standings, squads, players = {}, {}, {}, []
    for c in fixture_polls(folder):
        fixtures.update((doc["fixture"]["id"], (c["poll_id"], seq, c["fetched_at"])) for seq, doc in enumerate(c["docs"]))
    for c in calls(folder, "standings"):
        if c["docs"]:
            standings[c["league"], c["season"]] = [(c["poll_id"], seq, c["fetched_at"]) for seq in range(len(c["docs"]))]
    squads = {c["team_id"]: (c["poll_id"], 0, c["fetched_at"]) for c in calls(folder, "squads") if c["docs"]}
    players = [(c["poll_id"], seq, c["fetched_at"]) for c in calls(folder, "players") for seq in range(len(c["docs"]))]
    tables = {"raw_fixtures": fixtures.values(), "raw_standings": [r for rows in standings.values() for r in rows], "raw_squads": squads.values(), "raw_players": players}
    return sorted((name, *row) for name, rows in tables.items() for row in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_goal_timeline_of_all_live_calls(spark, data_dir, folder):
    found = goal_timeline_stream(spark, f"{data_dir}/{folder}")
    assert sorted(map(tuple, found.collect())) == sorted(goal_timeline(calls(f"{data_dir}/{folder}", "fixtures", "live_calls")))


def test_goals_in_any_order_of_arrival(spark, tmp_path):
    """Made-up polls: two goals at once, one taken back for good, one taken back and given again, a missing score."""
    def poll(number, home, away, minute):
        doc = {"fixture": {"id": 5, "status": {"elapsed": minute}}, "goals": {"home": home, "away": away}}
        return (number, 1, 2022, DAY + dt.timedelta(minutes=number), body(doc))

    polls = [poll(1, None, 0, None), poll(2, 2, 0, 11), poll(3, 2, 1, 20), poll(4, 3, 0, 31), poll(5, 2, "1", "45"), poll(6, None, 1, 46)]
    expected = [(5, "away", 1, 3, 0, polls[2][3], 20), (5, "home", 1, 2, 0, polls[1][3], 11), (5, "home", 2, 2, 0, polls[1][3], 11)]
    for turn, order in enumerate(([0, 1, 2, 3, 4, 5], [5, 3, 1, 0, 2, 4, 3, 3])):
        source, out = tmp_path / f"in{turn}", str(tmp_path / f"out{turn}")
        for file, at in enumerate(order):  # a stop after every call; each start resumes from the checkpoint
            spark.createDataFrame([polls[at]], LANDING["fixtures"]).coalesce(1).write.parquet(f"{source}/{file}")
            goal_stream(spark, str(source), out, {"availableNow": True}).awaitTermination()
        assert sorted(map(tuple, timeline(goal_marks(out).read(spark)).collect())) == expected
