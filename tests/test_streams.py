import random

import pytest
from pyspark.sql import functions as F

from matchday import schemas
from matchday.plans import batch
from matchday.plans.jobs import load_feed, quarantine_table, raw_store
from matchday.sources.store import VersionedTable
from matchday.streaming import jobs as S

from .cases import at
from .conftest import body

ONCE = {"availableNow": True}


def fixture(fid, status, home=None):
    return {"fixture": {"id": fid, "status": {"short": status}}, "goals": {"home": home, "away": 0}}


def fixture_calls():
    calls = []
    for poll in range(1, 13):
        docs = [fixture(f, "FT" if poll > 8 else "1H", poll % 4) for f in (1, 2, 3)]
        calls.append((poll, 1, 2030, at(poll), body(*docs)))
    calls.append((13, 1, 2030, at(13), "{broken"))
    calls.append((5, 1, 2030, at(5), calls[4][4]))  # repeated delivery, late
    return calls


def write_files(spark, folder, feed, calls, per_file=2):
    """Land ``calls`` as several Parquet files, in shuffled order."""
    chunks = [calls[i:i + per_file] for i in range(0, len(calls), per_file)]
    random.Random(7).shuffle(chunks)
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk, schemas.LANDING[feed]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/chunk-{i:03d}"
        )
    return len(chunks)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_fixture_stream_equals_batch_with_restart(spark, landing, tmp_path):
    calls = fixture_calls()
    landing.write("fixtures", calls)
    source = tmp_path / "source"
    half = len(calls) // 2
    write_files(spark, source / "a", "fixtures", calls[:half])
    out = str(tmp_path / "out")
    S.run_to_end(S.store_stream(spark, "fixtures", str(source), out, ONCE, max_files_per_trigger=1))
    # more calls land; the restarted stream resumes from its checkpoint
    write_files(spark, source / "b", "fixtures", calls[half:])
    S.run_to_end(S.store_stream(spark, "fixtures", str(source), out, ONCE, max_files_per_trigger=1))
    expected = rows(batch.raw_fixtures(spark, landing.root))
    assert rows(raw_store(out, "fixtures").read(spark)) == expected
    rejected = quarantine_table(out, "fixtures").read(spark).dropDuplicates(["poll_id"]).collect()
    assert [(r.poll_id, r.reason) for r in rejected] == [(13, "bad_json")]


def test_replayed_batch_changes_nothing(spark, tmp_path):
    calls = spark.createDataFrame(fixture_calls(), schemas.LANDING["fixtures"])
    out = str(tmp_path / "out")
    store = raw_store(out, "fixtures")
    first = calls.filter("poll_id <= 6")
    second = calls.filter("poll_id > 6")
    load_feed(spark, first, "fixtures", store, fold=False)
    load_feed(spark, second, "fixtures", store, fold=False)
    after = rows(store.read(spark))
    load_feed(spark, second, "fixtures", store, fold=False)  # the same micro-batch again
    load_feed(spark, first, "fixtures", store, fold=False)  # and an earlier one, late
    assert rows(store.read(spark)) == after
    load_feed(spark, first, "fixtures", store)
    assert rows(store.base.read(spark)) == after


def test_player_stream_appends_each_call_once_and_keeps_scorers(spark, landing, tmp_path):
    docs = [{"player": {"id": i, "name": f"P{i}", "nationality": "N"},
             "statistics": [{"team": {"name": "T"}, "goals": {"total": i % 3}}]} for i in range(1, 6)]
    calls = [(p, 10 + p % 2, 2030, 1, at(p), body(*docs)) for p in range(1, 7)]
    calls.append(calls[2])  # repeated delivery
    landing.write("players", calls)
    source = tmp_path / "source"
    write_files(spark, source, "players", calls)
    out = str(tmp_path / "out")
    S.run_to_end(S.top_scorers_stream(spark, str(source), out, ONCE, max_files_per_trigger=1))
    assert rows(raw_store(out, "players").read(spark)) == rows(batch.raw_players(spark, landing.root))
    totals = VersionedTable(f"{out}/scorer_totals", S.TOTALS_SCHEMA).read(spark)
    streamed = [tuple(r) for r in S.scorers_from_totals(totals).collect()]
    assert streamed == [tuple(r) for r in batch.top_scorers(spark, landing.root).collect()]


def test_load_counts_stream_counts_each_call_once(spark, landing, tmp_path):
    landing.write("fixtures", fixture_calls())
    landing.write("squads", [(30, 7, at(1), body({"team": {"id": 7}}, {"team": {"id": 8}})),
                             (31, 7, at(2), body())])
    landing.write("players", [(40, 10, 2030, 1, at(1), body({"player": {"id": 1}}, {"player": {"id": 2}})),
                              (40, 10, 2030, 1, at(1), body({"player": {"id": 1}}, {"player": {"id": 2}})),
                              (41, 11, 2030, 1, at(1), body())])
    out = str(tmp_path / "out")
    sources = {feed: f"{landing.root}/{table}.parquet" for feed, table in
               (("fixtures", "fixture_calls"), ("standings", "standing_calls"), ("squads", "squad_calls"),
                ("players", "player_calls"))}
    S.run_to_end(S.load_counts_stream(spark, sources, out, ONCE))
    got = rows(VersionedTable(f"{out}/load_counts", S.COUNTS_SCHEMA).read(spark))
    want = rows(batch.load_counts(spark, landing.root))
    assert got == want
    assert ("players", 11, 0) in want and ("squads", None, 1) in want and ("standings", None, 0) in want


@pytest.mark.parametrize("feed", ["standings", "squads"])
def test_other_store_streams_equal_batch(spark, landing, tmp_path, feed):
    if feed == "standings":
        calls = [(p, 1 + p % 2, 2030, at(p), body({"league": {"v": p}}) if p % 3 else body()) for p in range(1, 9)]
        expected = batch.raw_standings
    else:
        calls = [(p, 7 + p % 2, at(p), body({"team": {"v": p}}) if p % 3 else body()) for p in range(1, 9)]
        expected = batch.raw_squads
    landing.write(feed, calls)
    source = tmp_path / "source"
    write_files(spark, source, feed, calls)
    out = str(tmp_path / "out")
    S.run_to_end(S.store_stream(spark, feed, str(source), out, ONCE, max_files_per_trigger=1))
    assert rows(raw_store(out, feed).read(spark)) == rows(expected(spark, landing.root))


def test_live_refresh_rewrites_reports(spark, landing, tmp_path):
    calls = fixture_calls()
    landing.write("fixtures", calls)
    landing.write("standings", [(100, 1, 2030, at(1), body({"league": {"standings": [[{"rank": 1, "group": "G"}]]}}))])
    out = str(tmp_path / "out")
    S.run_to_end(S.live_refresh(spark, f"{landing.root}/fixture_calls.parquet",
                                f"{landing.root}/standing_calls.parquet", out, ONCE))
    assert rows(raw_store(out, "fixtures").read(spark)) == rows(batch.raw_fixtures(spark, landing.root))
    results = VersionedTable(f"{out}/match_results", S.RESULTS_SCHEMA).read(spark)
    assert rows(results) == rows(batch.match_results(spark, landing.root))
    standings = VersionedTable(f"{out}/group_standings", S.STANDINGS_SCHEMA).read(spark)
    assert rows(standings) == rows(batch.group_standings(spark, landing.root))


def test_live_scoreboard_reads_every_body_once(spark, tmp_path, monkeypatch):
    """Three batches of made-up polls, the last one first: the board shows who plays now, and a late call changes nothing."""
    polls = [
        [(7, 1, 2030, at(7), body(fixture(1, "2H", 2), fixture(2, "FT", 1))), (8, 1, 2030, at(8), "{broken")],
        [(5, 1, 2030, at(5), body(fixture(2, "2H", 1), fixture(3, "HT"))), (5, 1, 2030, at(5), body(fixture(2, "2H", 1), fixture(3, "HT")))],
        [(6, 1, 2030, at(6), None), (4, 1, 2030, at(4), body(fixture(1, "1H"), fixture(3, "NS"), fixture(4, "live")))],
    ]
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        reads.add(1)
        return text

    calls = S.read_calls_stream
    monkeypatch.setattr(S, "read_calls_stream", lambda *a: calls(*a).withColumn("body", counted("body")))
    source, out = str(tmp_path / "calls"), str(tmp_path / "out")
    for rows_ in polls:
        spark.createDataFrame(rows_, schemas.LANDING["fixtures"]).coalesce(1).write.mode("append").parquet(source)
        S.run_to_end(S.live_scoreboard_stream(spark, source, out, ONCE))
    board = VersionedTable(f"{out}/live_scoreboard", S.SCOREBOARD_SCHEMA).read(spark)
    assert rows(board.select("fixture_id", "home_goals", "status", "fetched_at")) == [("1", "2", "2H", at(7)), ("3", None, "HT", at(5))]
    assert rows(quarantine_table(out, "fixtures").read(spark).select("poll_id", "reason")) == [(6, "null_body"), (8, "bad_json")]
    assert reads.value == sum(map(len, polls))
