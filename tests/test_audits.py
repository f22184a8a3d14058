from datetime import date

from matchday.operators import history
from matchday.plans import batch, runs, scoped

from .cases import at
from .conftest import body


def fx(fid, status, home=None, away=None):
    return {"fixture": {"id": fid, "status": {"short": status}}, "goals": {"home": home, "away": away}}


def test_duplicate_calls_freshness_and_outcomes(spark, landing):
    landing.write("fixtures", [
        (1, 1, 2030, at(1), body(fx(1, "NS"))),
        (1, 1, 2030, at(1), body(fx(1, "NS"))),
        (2, 1, 2030, at(60 * 24), body()),
        (3, 2, 2030, at(60 * 24 + 1), None),
    ])
    dup = [tuple(r) for r in batch.duplicate_calls(spark, landing.root).collect()]
    assert dup == [("fixtures", 1, 2)]
    fresh = {r.key_id: r for r in batch.feed_freshness(spark, landing.root).collect()}
    assert (fresh[1].calls, fresh[1].valid_calls, fresh[1].nonempty_calls) == (2, 2, 1)
    assert fresh[1].last_fetched_at == at(60 * 24) and fresh[1].last_nonempty_at == at(1)
    assert (fresh[2].calls, fresh[2].valid_calls, fresh[2].last_nonempty_at) == (1, 0, None)
    outcomes = sorted(tuple(r) for r in batch.poll_outcomes(spark, landing.root).collect())
    assert outcomes == [("fixtures", date(2030, 6, 1), 1, 0, 0, 1, 1), ("fixtures", date(2030, 6, 2), 2, 1, 1, 0, 0)]


def test_fixture_state_changes_over_polls_and_hours(spark, landing):
    polls = [
        (1, at(0), fx(7, "NS")),
        (2, at(5), fx(7, "NS")),
        (3, at(70), fx(7, "1H", 0, 0)),
        (4, at(75), fx(7, "1H", "0", 0)),       # quoted score: same text
        (5, at(200), fx(7, "1H", 1, 0)),
        (6, at(201), fx(7, "1H", 1, 0)),
        (7, at(500), fx(7, "FT", 1, 0)),
    ]
    calls = [(p, 1, 2030, t, body(d)) for p, t, d in polls]
    calls.append(calls[2])  # repeated delivery
    landing.write("fixtures", calls)
    got = [(r.poll_id, r.status, r.home_goals, r.previous_status)
           for r in batch.fixture_state_changes(spark, landing.root).orderBy("poll_id").collect()]
    assert got == [(1, "NS", None, None), (3, "1H", "0", "NS"), (5, "1H", "1", "1H"), (7, "FT", "1", "1H")]


def test_time_in_each_live_status(spark):
    log = [
        (7, 1, 0, at(0), "NS"),
        (7, 2, 0, at(10), "1H"),
        (7, 3, 0, at(15), "1H"),  # a goal
        (7, 4, 0, at(55), "HT"),
        (7, 5, 0, at(60), "1H"),  # shown by a stale answer
        (7, 6, 0, at(62), "HT"),
        (8, 2, 1, at(10), "2H"),
        (9, 2, 2, at(10), "P"),
        (9, 6, 0, at(11), "PEN"),
    ]
    changes = spark.createDataFrame(log, "fixture_id int, poll_id long, seq int, fetched_at timestamp_ntz, status string")
    got = sorted(tuple(r) for r in history.fixture_status_durations(changes).collect())
    assert got == [
        (7, "1H", at(10), 47 * 60.0, False),
        (7, "HT", at(55), 5 * 60.0, True),
        (8, "2H", at(10), None, True),
        (9, "P", at(10), 60.0, False),
    ]


def test_goals_added_between_polls(spark, landing):
    def doc(*entries):
        stats = [{"league": {"id": league, "season": 2030}, "goals": {"total": total}} for league, total in entries]
        return body({"player": {"id": 9}, "statistics": stats})

    polls = [doc((1, 0), (2, 1)), doc((2, 1), (1, "2")), doc((1, None), (2, "x")), doc((1, 1), (None, 4)), doc((1, 3), (1, 1), ("2", 5))]
    calls = [(i, 5, 2030, 1, at(i * 1000), b) for i, b in enumerate(polls, 1)]
    landing.write("players", [*calls, calls[1], calls[4]])  # two repeated deliveries
    got = sorted((r.poll_id, r.league_id or 0, r.goals_total, r.goals_added) for r in batch.player_goal_deltas(spark, landing.root).collect())
    assert got == [(1, 2, 1, 1), (2, 1, 2, 2), (4, 0, 4, 4), (4, 1, 1, -1), (5, 0, 5, 1), (5, 1, 4, 3)]


def test_team_rank_history_keeps_every_poll(spark, landing):
    def doc(rank):
        entry = {"rank": rank, "team": {"id": 5, "name": "A"}, "group": "G", "points": 3}
        return {"league": {"standings": [[entry]]}}

    landing.write("standings", [(1, 1, 2030, at(1), body(doc(2))), (2, 1, 2030, at(2), body(doc(1))),
                                (2, 1, 2030, at(2), body(doc(1)))])
    got = sorted((r.poll_id, r.team_id, r.rank) for r in batch.team_rank_history(spark, landing.root).collect())
    assert got == [(1, 5, 2), (2, 5, 1)]


def test_scope_and_tracked_team_coverage(spark, landing):
    landing.write_tracked([(1, 2030, 7, "A", at(0)), (1, 2030, 7, "a ", at(0)), (1, 2030, 8, None, at(0)),
                           (2, 2030, 9, "C", at(0))])
    landing.write("fixtures", [(1, 1, 2030, at(1), body(fx(1, "FT", 1, 0))), (2, 2, 2030, at(1), body(fx(2, "FT", 0, 1)))])
    landing.write("squads", [(3, 7, at(1), body({"team": {"name": "A"}, "players": [{"id": 1, "name": "x"}]})),
                             (4, 9, at(2), body({"team": {"name": "C"}})), (5, 7, at(3), body())])
    landing.write("players", [(6, 7, 2030, 1, at(1), body({"player": {"id": 1}})),
                              (7, 7, 2029, 1, at(1), body({"player": {"id": 1}}))])
    scope = sorted((r.feed, r.poll_id) for r in scoped.competition_scope(spark, landing.root, 1, 2030).collect())
    assert scope == [("fixtures", 1), ("players", 6), ("squads", 3), ("squads", 5)]
    assert [r.fixture_id for r in scoped.match_results_scoped(spark, landing.root, 1, 2030).collect()] == ["1"]
    labelled = sorted((r.league, r.fixture_id) for r in scoped.match_results_by_competition(spark, landing.root).collect())
    assert labelled == [(1, "1"), (2, "2")]
    cover = {r.team_id: (r.squad_calls, r.player_calls) for r in batch.tracked_team_coverage(spark, landing.root).collect()}
    assert cover == {7: (1, 1), 8: (0, 0), 9: (1, 0)}
    stats = [tuple(r) for r in scoped.team_stats_scoped(spark, landing.root, 1, 2030).collect()]
    assert stats == [("A", 1, 0)]


def test_quality_checks(spark, landing):
    landing.write("fixtures", [(1, 1, 2030, at(1), body(fx(1, "FT", 1, 0), fx(2, "FT", 0, 0)))])
    landing.write("players", [(2, 7, 2030, 1, at(1), body({"player": {"id": 1, "name": "a"}})),
                              (3, 7, 2030, 1, at(2), body({"player": {"id": 1, "name": "a"}}))])
    landing.write("squads", [(4, 7, at(1), body({"team": {"name": "A"}, "players": [{"id": None, "name": "x"}]}))])
    unique = [tuple(r) for r in batch.check_unique(spark, landing.root).collect()]
    assert unique == [("stg_players", "player_id", "1", 2)]
    report = {r.table_name: (r.rows, r.null_rows, r.repeated_values, r.passed)
              for r in runs.quality_report(spark, landing.root).collect()}
    assert report == {"stg_fixtures": (2, 0, 0, True), "stg_players": (2, 0, 1, False),
                      "stg_squads": (1, 1, 0, False), "stg_standings": (0, 0, 0, True)}


def test_full_refresh_is_repeatable(spark, landing, tmp_path):
    landing.write("fixtures", [(1, 1, 2030, at(1), body(fx(855800, "FT", 1, 0)))])
    landing.write("players", [(2, 7, 2030, 1, at(1), body({"player": {"id": 1, "name": "a"},
                                                            "statistics": [{"goals": {"total": 2}}]}))])
    out = str(tmp_path / "out")
    first = dict(map(tuple, runs.full_refresh(spark, landing.root, out).collect()))
    second = dict(map(tuple, runs.full_refresh(spark, landing.root, out).collect()))
    assert first == second
    assert first["raw_players"] == 1 and first["top_scorers"] == 1 and first["knockout_results"] == 1


def test_team_form_reads_newest_first(spark, landing):
    def match(fid, day, home, away, hg, ag):
        return {"fixture": {"id": fid, "date": f"2030-06-{day:02d}T16:00:00+00:00", "status": {"short": "FT"}},
                "teams": {"home": {"name": home}, "away": {"name": away}}, "goals": {"home": hg, "away": ag}}
    docs = [match(1, 1, "A", "B", 1, 0), match(2, 2, "B", "A", 2, 0), match(3, 3, "A", "C", 1, 1),
            match(4, 4, "C", "A", 0, 3), match(5, 5, "A", "B", None, 1), match(6, 6, "B", "A", 0, 1),
            match(7, 7, "A", "C", 2, 0)]
    landing.write("fixtures", [(1, 1, 2030, at(1), body(*docs))])
    form = {r.team: (r.form, r.wins, r.draws, r.losses) for r in scoped.team_form(spark, landing.root).collect()}
    # A, newest first: W (7), W (6), D (5, NULL score), W (4), D (3); match 2 and 1 are older than five
    assert form["A"] == ("WWDWD", 3, 2, 0)
    assert form["C"] == ("LLD", 0, 1, 2)
