from decimal import Decimal

import pytest

from matchday.plans import batch

from .cases import FIXTURE_DOCS, PLAYER_DOCS, SQUAD_DOCS, STANDINGS_DOCS, at
from .conftest import body


@pytest.fixture
def fixtures_landing(landing):
    return landing.write("fixtures", [(1, 1, 2030, at(1), body(*FIXTURE_DOCS))])


def test_match_results_compare_scores_as_numbers(spark, fixtures_landing):
    rows = {r.fixture_id: r.result for r in batch.match_results(spark, fixtures_landing.root).collect()}
    # PEN is not a finished status; a NULL score is a draw
    assert rows == {"855794": "Home Win", "855795": "Away Win", "1000000": "Draw", "9": "Draw"}


def test_knockout_cut_off_is_text_by_default(spark, fixtures_landing):
    text = {r.fixture_id for r in batch.knockout_results(spark, fixtures_landing.root).collect()}
    numeric = {r.fixture_id for r in batch.knockout_results_numeric(spark, fixtures_landing.root).collect()}
    assert text == {"855795", "9"}
    assert numeric == {"855795", "1000000"}


def test_timeline_orders_date_text_with_nulls_last(spark, fixtures_landing):
    ids = [r.fixture_id for r in batch.match_timeline(spark, fixtures_landing.root).collect()]
    assert ids == ["855794", "855795", "1000000", "9"]
    ko = [r.fixture_id for r in batch.knockout_timeline(spark, fixtures_landing.root).collect()]
    assert ko == ["855795", "9"]


def test_scorelines_and_boards(spark, fixtures_landing):
    rows = {r.fixture_id: (r.scoreline, r.home_won, r.away_won)
            for r in batch.match_scorelines(spark, fixtures_landing.root).collect()}
    assert rows["855794"] == ("10 - 2", True, False)
    assert rows["9"] == ("3 - ", False, False)
    board = [r.fixture_id for r in batch.knockout_board(spark, fixtures_landing.root).collect()]
    assert board == ["855795", "9"]


def test_flatten_fixtures_keeps_text(spark, landing):
    doc = {"fixture": {"id": 5, "date": "x", "status": {"short": "FT"}},
           "teams": {"home": {"name": "Ä "}, "away": {"name": "b"}}, "goals": {"home": "2", "away": 3}}
    landing.write("fixtures", [(1, 1, 2030, at(1), body(doc))])
    row = batch.flatten_fixtures(spark, landing.root).collect()[0]
    assert tuple(row) == ("5", "x", "Ä ", "b", "2", "3", "FT")


@pytest.fixture
def players_landing(landing):
    return landing.write("players", [(1, 10, 2030, 1, at(1), body(*PLAYER_DOCS))])


def test_players_flatten_clean_and_scorers(spark, players_landing):
    assert batch.flatten_players(spark, players_landing.root).count() == 6
    clean = batch.clean_players(spark, players_landing.root).collect()
    assert len(clean) == 5
    assert sorted(r.rating for r in clean if r.rating is not None) == [Decimal("6.67"), Decimal("7.13")]
    scorers = [tuple(r) for r in batch.top_scorers(spark, players_landing.root).collect()]
    assert scorers == [("Ash", "North", "Alder", 3), ("Bay", None, "Birch", 1)]


def test_repeated_polls_multiply_totals_unless_current(spark, landing):
    landing.write("players", [
        (1, 10, 2030, 1, at(1), body(*PLAYER_DOCS)),
        (2, 10, 2030, 1, at(2), body(*PLAYER_DOCS)),
        (2, 10, 2030, 1, at(2), body(*PLAYER_DOCS)),  # repeated delivery counts once
    ])
    appended = [tuple(r) for r in batch.top_scorers(spark, landing.root).collect()]
    assert appended == [("Ash", "North", "Alder", 6), ("Bay", None, "Birch", 2)]
    current = [tuple(r) for r in batch.top_scorers_current(spark, landing.root).collect()]
    assert current == [("Ash", "North", "Alder", 3), ("Bay", None, "Birch", 1)]


@pytest.mark.parametrize("field,value", [("rating", "99.995"), ("age", ""), ("age", "1.5")])
def test_bad_staging_cast_fails_the_job(spark, landing, field, value):
    doc = {"player": {"id": 1, "name": "Ash", "age": 20},
           "statistics": [{"team": {"name": "A"}, "goals": {"total": 1}, "games": {"rating": "7.0"}}]}
    if field == "rating":
        doc["statistics"][0]["games"]["rating"] = value
    else:
        doc["player"]["age"] = value
    landing.write("players", [(1, 10, 2030, 1, at(1), body(doc))])
    with pytest.raises(Exception):
        batch.clean_players(spark, landing.root).collect()
    failures = [tuple(r) for r in batch.cast_failures(spark, landing.root).collect()]
    assert failures == [("players", "1", field, value, 1)]


def test_standings_flatten_order_and_top_two(spark, landing):
    landing.write("standings", [(1, 1, 2030, at(1), body(*STANDINGS_DOCS))])
    assert batch.flatten_standings(spark, landing.root).count() == 4
    order = [(r.team_name, r.rank) for r in batch.group_standings(spark, landing.root).collect()]
    assert order == [("Alder", 1), ("Birch", 2), ("Cedar", 2), ("Elm", None)]
    flags = {r.team_name: (r.place, r.is_top_two) for r in batch.group_top_two(spark, landing.root).collect()}
    assert flags == {"Alder": (1, True), "Birch": (2, True), "Cedar": (3, False), "Elm": (4, False)}
    tables = batch.group_tables(spark, landing.root).collect()
    assert [t.team_name for t in tables[0].teams] == ["Alder", "Birch", "Cedar", "Elm"]


def test_squads_flatten_clean_and_team_stats(spark, landing):
    landing.write("squads", [(i + 1, i + 1, at(i), body(doc)) for i, doc in enumerate(SQUAD_DOCS)])
    assert batch.flatten_squads(spark, landing.root).count() == 6
    assert batch.clean_squads(spark, landing.root).count() == 5
    stats = [tuple(r) for r in batch.team_stats(spark, landing.root).collect()]
    assert stats == [("Alder", 3, 2), ("Cedar", 1, 1)]
    approx = [tuple(r) for r in batch.team_stats_approx(spark, landing.root).collect()]
    assert approx == stats


def test_scorer_board_places_and_labels(spark, landing):
    docs = [{"player": {"id": i, "name": f"P{i:02d}", "nationality": None if i == 3 else "N"},
             "statistics": [{"team": {"name": "T"}, "goals": {"total": 1 if i % 2 else 2}}]}
            for i in range(1, 26)]
    landing.write("players", [(1, 10, 2030, 1, at(1), body(*docs))])
    board = batch.scorer_board(spark, landing.root).collect()
    assert [r.place for r in board] == list(range(1, 21))
    assert [r.is_podium for r in board[:4]] == [True, True, True, False]
    assert board[0].name == "P02" and board[0].goals_label == "2 goals"
    ones = [r for r in board if r.total_goals == 1]
    assert ones[0].goals_label == "1 goal"
    labels = {r.name: r.origin_label for r in batch.scorer_labels(spark, landing.root).collect()}
    assert labels["P03"] == " · T" and labels["P01"] == "N · T"
