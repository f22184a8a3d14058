import json
import random

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from matchday import schemas
from matchday.operators import merge
from matchday.plans import batch, jobs, runs

from .cases import at
from .conftest import body

ROW = "key int, poll_id bigint, seq int, value string"
# poll 1 is [(1, a), (2, b)], poll 2 is [(2, c), (3, d), (3, e)], poll 3 is empty
POLLS = [(1, 1, 0, "a"), (2, 1, 1, "b"), (2, 2, 0, "c"), (3, 2, 1, "d"), (3, 2, 2, "e")]


def rows(df):
    return sorted((r.key, r.value) for r in df.collect())


def test_the_four_load_modes(spark):
    new = spark.createDataFrame(POLLS, ROW)
    empty = new.limit(0)
    assert rows(merge.upsert(empty, new, ["key"])) == [(1, "a"), (2, "c"), (3, "e")]
    assert rows(merge.snapshot_replace(empty, new)) == [(2, "c"), (3, "d"), (3, "e")]
    assert rows(merge.append_new(empty, new)) == [(1, "a"), (2, "b"), (2, "c"), (3, "d"), (3, "e")]
    assert rows(merge.insert_absent(empty, new, ["key"])) == [(1, "a"), (2, "b"), (3, "d")]


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.sampled_from(POLLS), min_size=1, max_size=8), st.integers(1, 3))
def test_upsert_and_replace_ignore_batching_and_repeats(spark, picked, cut):
    """Loading in any split and order, with repeats, equals one load of the distinct rows."""
    distinct = sorted(set(picked))
    once = spark.createDataFrame(distinct, ROW)
    shuffled = list(picked)
    random.Random(len(picked)).shuffle(shuffled)
    first, second = shuffled[:cut], shuffled[cut:]
    up = merge.upsert(once.limit(0), spark.createDataFrame(first, ROW), ["key"])
    up = merge.upsert(up, spark.createDataFrame(second, ROW), ["key"])
    assert rows(up) == rows(merge.upsert(once.limit(0), once, ["key"]))
    rep = merge.snapshot_replace(once.limit(0), spark.createDataFrame(first, ROW))
    rep = merge.snapshot_replace(rep, spark.createDataFrame(second, ROW))
    assert rows(rep) == rows(merge.snapshot_replace(once.limit(0), once))
    app = merge.append_new(once.limit(0), spark.createDataFrame(first, ROW), ["poll_id", "seq"])
    app = merge.append_new(app, spark.createDataFrame(second + first, ROW), ["poll_id", "seq"])
    assert rows(app) == rows(once)


def fixture(fid, status, home=None, away=None):
    return {"fixture": {"id": fid, "status": {"short": status}}, "goals": {"home": home, "away": away}}


def test_load_fixtures_latest_poll_and_position_win(spark, landing, tmp_path):
    landing.write("fixtures", [
        (3, 1, 2030, at(9), body(fixture(1, "FT", 2, 1))),
        (2, 1, 2030, at(5), body(fixture(1, "2H", 1, 1), fixture(2, "NS"), fixture(2, "1H", 0, 0))),
        (1, 1, 2030, at(1), body(fixture(1, "NS"), fixture(3, "NS"))),
        (4, 1, 2030, at(12), body()),
    ])
    out = str(tmp_path / "out")
    store = runs.load_fixtures(spark, landing.root, out)
    got = {r.fixture_id: (r.poll_id, r.seq, json.loads(r.data)["fixture"]["status"]["short"]) for r in store.collect()}
    assert got == {1: (3, 0, "FT"), 2: (2, 2, "1H"), 3: (1, 1, "NS")}
    # loading again changes nothing
    again = runs.load_fixtures(spark, landing.root, out)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, store.collect()))


def test_load_standings_latest_nonempty_call_per_competition(spark, landing):
    landing.write("standings", [
        (1, 1, 2030, at(1), body({"league": {"id": 1, "v": 1}})),
        (2, 1, 2030, at(2), body({"league": {"id": 1, "v": 2}}, {"league": {}})),
        (3, 1, 2030, at(3), body()),
        (4, 2, 2030, at(4), body({"league": {"id": 2}})),
        (5, 1, 2031, at(5), '{"response": null}'),
    ])
    got = sorted((r.league, r.season, r.poll_id, r.seq) for r in batch.raw_standings(spark, landing.root).collect())
    assert got == [(1, 2030, 2, 0), (1, 2030, 2, 1), (2, 2030, 4, 0)]
    whole = sorted((r.poll_id, r.seq) for r in batch.raw_standings_whole_table(spark, landing.root).collect())
    assert whole == [(4, 0)]


def test_load_squads_uses_first_document_and_requested_team(spark, landing):
    landing.write("squads", [
        (1, 7, at(1), body({"team": {"id": 70}, "players": []}, {"team": {"id": 99}})),
        (2, 7, at(2), body()),
        (3, 8, at(3), body({"team": {"id": 8}})),
        (0, 8, at(0), body({"team": {"id": 8, "old": True}})),
    ])
    got = {r.team_id: (r.poll_id, json.loads(r.data)["team"]["id"]) for r in batch.raw_squads(spark, landing.root).collect()}
    assert got == {7: (1, 70), 8: (3, 8)}


def test_players_append_upsert_and_insert_absent(spark, landing, tmp_path):
    def p(pid, goals):
        return {"player": {"id": pid}, "statistics": [{"goals": {"total": goals}}]}

    landing.write("players", [
        (1, 10, 2030, 1, at(1), body(p(1, 1), p(2, 1))),
        (2, 10, 2030, 1, at(2), body(p(1, 2))),
        (2, 10, 2030, 1, at(2), body(p(1, 2))),
        (3, 11, 2030, 1, at(3), body(p(1, 5))),
    ])
    out = str(tmp_path / "out")
    appended = runs.load_players(spark, landing.root, out)
    assert sorted((r.poll_id, r.seq) for r in appended.collect()) == [(1, 0), (1, 1), (2, 0), (3, 0)]
    again = runs.load_players(spark, landing.root, out)
    assert again.count() == 4
    upserted = sorted((r.team_id, r.player_id, r.poll_id) for r in batch.players_upsert(spark, landing.root).collect())
    assert upserted == [(10, 1, 2), (10, 2, 1), (11, 1, 3)]
    first = sorted((r.team_id, r.player_id, r.poll_id) for r in batch.players_insert_absent(spark, landing.root).collect())
    assert first == [(10, 1, 1), (10, 2, 1), (11, 1, 3)]


def test_a_fixtures_load_reads_every_body_once(spark, tmp_path):
    """The store and the quarantine get the same as from separate passes, also for odd and repeated calls."""
    rejected = [
        (5, 1, 2030, at(5), None), (6, 1, 2030, at(6), "{"), (7, 1, 2030, at(7), body(fixture(1, "FT"), fixture("1", "FT"))),
        (8, 1, 2030, at(8), "{}"), (8, 1, 2030, at(8), "{}"), (9, None, None, at(9), body(None)),
    ]
    valid = [
        (1, 1, 2030, at(1), body(fixture(1, "NS"), fixture(2, "NS"), fixture(2, "1H"))), (2, 1, 2030, at(2), body(fixture(1, "1H"))),
        (2, 1, 2030, at(2), body(fixture(1, "1H"))), (3, 1, 2030, at(3), body()), (4, 1, 2030, at(4), '{"response": null}'),
    ]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    calls = spark.createDataFrame(rejected + valid, schemas.LANDING["fixtures"]).withColumn("body", counted("body"))
    out = str(tmp_path)
    store = jobs.load_feed(spark, calls, "fixtures", jobs.raw_store(out, "fixtures"), jobs.quarantine_table(out, "fixtures"))
    assert reads.value == len(rejected + valid)
    assert sorted((r.fixture_id, r.poll_id, r.seq, r.fetched_at, json.loads(r.data)) for r in store.collect()) == [
        (1, 2, 0, at(2), fixture(1, "1H")), (2, 1, 2, at(1), fixture(2, "1H")),
    ]
    assert sorted(map(tuple, jobs.quarantine_table(out, "fixtures").read(spark).collect())) == [
        ("fixtures", 5, at(5), "null_body"), ("fixtures", 6, at(6), "bad_json"), ("fixtures", 7, at(7), "missing_id"),
        ("fixtures", 8, at(8), "no_response"), ("fixtures", 9, at(9), "missing_id"),
    ]
