"""Brackets, tables, ratings and team names against plain Python versions over whole landing tables."""

import numpy as np
import pytest
import pyarrow.parquet as pq
from decimal import ROUND_HALF_UP, Decimal

from matchday.plans import batch

from .cases import at as minute
from .conftest import body
from .plain import at, counted, entries, finished, goals, outcome, stores, whole


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_knockout_bracket(spark, folder):
    cups = {r["league_id"] for r in pq.read_table(f"{folder}/competitions.parquet").to_pylist() if r["kind"] == "Cup"}
    bracket = []
    for fid, doc in stores(folder)[0].items():
        league, stage = whole(at(doc, "league", "id")), at(doc, "league", "round")
        if league in cups and stage is not None and not stage.startswith("Group Stage"):
            teams = [whole(at(doc, "teams", s, "id")) for s in ("home", "away")]
            bracket.append([league, whole(at(doc, "league", "season")), stage, fid, whole(at(doc, "fixture", "timestamp")), *teams,
                            at(doc, "fixture", "status", "short"), goals(doc, "home"), goals(doc, "away")])

    def following(match, team):
        later = [(m[4], m[3]) for m in bracket if m[:2] == match[:2] and None not in (m[4], match[4], team) and team in m[5:7] and (m[4], m[3]) > (match[4], match[3])]
        return min(later)[1] if later else None

    expected = [(*m, following(m, m[5]), following(m, m[6])) for m in bracket]
    assert rows(batch.knockout_bracket(spark, folder)) == sorted(expected, key=repr)


def test_standings_from_matches(spark, folder):
    fixtures, standings, _, _ = stores(folder)
    table, feed = {}, {}
    for doc in fixtures.values():
        league, season, stage = whole(at(doc, "league", "id")), whole(at(doc, "league", "season")), at(doc, "league", "round") or ""
        if finished(doc) and stage.startswith(("Group Stage", "Regular Season")) and None not in (league, season):
            diff = 0 if None in (goals(doc, "home"), goals(doc, "away")) else goals(doc, "home") - goals(doc, "away")
            for side, sign in (("home", 1), ("away", -1)):
                team = whole(at(doc, "teams", side, "id"))
                if team is not None:
                    played, points, total = table.get((league, season, team), (0, 0, 0))
                    table[league, season, team] = (played + 1, points + {1: 3, 0: 1, -1: 0}[outcome(doc) * sign], total + diff * sign)
    for key, docs in standings.items():
        for entry in entries(docs):
            team = whole(at(entry, "team", "id"))
            if team is not None:
                feed.setdefault((*key, team), (whole(at(entry, "all", "played")), whole(entry.get("points")), whole(entry.get("goalsDiff"))))
    expected = [(*key, *table.get(key, (0, 0, 0)), *feed.get(key, (None,) * 3), table.get(key, (0, 0, 0)) == feed.get(key)) for key in {*table, *feed}]
    assert rows(batch.standings_from_matches(spark, folder)) == sorted(expected, key=repr)


def test_team_directory(spark, folder):
    fixtures, standings, squads, players = stores(folder)
    mentions = {
        "fixtures": [at(d, "teams", s) for d in fixtures.values() for s in ("home", "away")],
        "standings": [at(e, "team") for docs in standings.values() for e in entries(docs)],
        "squads": [at(d, "team") for d in squads.values()],
        "players": [at(s, "team") for d in players.values() for s in d.get("statistics") or []],
    }
    named = [(feed, t["id"], t.get("name")) for feed, teams in mentions.items() for t in teams if whole(at(t, "id")) is not None]
    expected = []
    for team in {t for _, t, _ in named}:
        names = counted(n for _, t, n in named if t == team and n is not None)
        best = min(names, key=lambda n: (-names[n], n), default=None)
        expected.append((team, best, len(names), *[any(f == feed and t == team for f, t, _ in named) for feed in mentions]))
    assert rows(batch.team_directory(spark, folder)) == sorted(expected, key=repr)


def statistics(doc):
    found = []
    for s in doc.get("statistics") or []:
        if isinstance(s, dict):
            rating = at(s, "games", "rating")
            found.append((whole(at(s, "league", "id")), at(s, "league", "name"), whole(at(s, "league", "season")), at(s, "games", "position"),
                          whole(at(s, "games", "appearences")), whole(at(s, "games", "minutes")),
                          None if rating is None else Decimal(str(rating)).quantize(Decimal("0.01"), ROUND_HALF_UP),
                          whole(at(s, "goals", "total")), whole(at(s, "goals", "assists")), whole(at(s, "cards", "yellow")), whole(at(s, "cards", "red"))))
    return found


def test_player_season_stats(spark, folder):
    expected = [(*key, at(doc, "player", "name"), *s) for key, doc in stores(folder)[3].items() for s in statistics(doc)]
    assert rows(batch.player_season_stats(spark, folder)) == sorted(expected, key=repr)


def test_team_sheets(spark, folder):
    _, _, squads, players = stores(folder)
    listed = {}
    for team, doc in squads.items():
        members = doc.get("players")
        for p in members if isinstance(members, list) else [members]:
            if whole(at(p, "id")) is not None:
                listed.setdefault((team, p["id"]), (p.get("name"), whole(p.get("number")), p.get("position")))
    expected = []
    for key in {*listed, *players}:
        name, number, position = listed.get(key, (None,) * 3)
        values = [[s[i] for s in statistics(players.get(key, {})) if s[i] is not None] for i in (4, 5, 7, 8)]
        expected.append((*key, at(players.get(key), "player", "name") if name is None else name, number, position,
                         key in listed, key in players, *[sum(v) if v else None for v in values]))
    assert rows(batch.team_sheets(spark, folder)) == sorted(expected, key=repr)


def test_team_ratings_solve_their_equations(spark, folder):
    games = []
    for doc in stores(folder)[0].values():
        home, away = (whole(at(doc, "teams", s, "id")) for s in ("home", "away"))
        if finished(doc) and None not in (home, away) and home != away:
            games += [(home, away, outcome(doc)), (away, home, -outcome(doc))]
    teams = sorted({g[0] for g in games})
    place = {t: i for i, t in enumerate(teams)}
    left, right = 2 * np.eye(len(teams)), np.ones(len(teams))
    for team, other, result in games:
        left[place[team], place[team]] += 1
        left[place[team], place[other]] -= 1
        right[place[team]] += result / 2
    exact = np.linalg.solve(left, right)
    found = {r.team_id: r for r in batch.team_ratings(spark, folder).collect()}
    assert sorted(found) == teams
    assert max(abs(found[t].rating - exact[place[t]]) for t in teams) < 1e-7
    assert all((found[t].played, found[t].wins, found[t].losses) == (sum(g[0] == t for g in games), sum(g[0] == t and g[2] > 0 for g in games), sum(g[0] == t and g[2] < 0 for g in games)) for t in teams)


def match(fid, home, away, score=(None, None), kickoff=None, status="FT", stage="Group Stage - 1"):
    return {"fixture": {"id": fid, "timestamp": kickoff, "status": {"short": status}}, "league": {"id": 1, "season": 2030, "round": stage},
            "teams": {"home": {"id": home}, "away": {"id": away}}, "goals": dict(zip(("home", "away"), score))}


def test_sides_missing_on_either_side_and_null_scores(spark, landing):
    """Made-up calls: one team only in the feed, one only in the matches, one match with a single score."""
    landing.write("fixtures", [(1, 1, 2030, minute(1), body(match(1, 10, 11, (2, 0)), match(2, 10, 11, (3, None)), match(3, "10", 11, (0, 1))))])
    entry = lambda team, **more: {"team": {"id": team}} | more
    table = [[entry(11, points=4, goalsDiff=-1, all={"played": 3}), entry(11, points=99), entry(12, points="1"), None], None]
    landing.write("standings", [(2, 1, 2030, minute(2), body({"league": {"standings": table}}))])
    assert rows(batch.standings_from_matches(spark, landing.root)) == [
        (1, 2030, 10, 2, 4, 2, None, None, None, False),
        (1, 2030, 11, 3, 4, -1, 3, 4, -1, True),
        (1, 2030, 12, 0, 0, 0, None, None, None, False),
    ]


def test_bracket_links_need_a_kickoff_and_a_team(spark, landing):
    """Made-up calls: matches without kick-off or team, and one team on both sides."""
    cup = dict(stage="Final", status="NS")
    docs = [match(1, 10, 11, kickoff=5, **cup), match(2, 11, None, kickoff=5, **cup), match(3, 10, 10, kickoff=7, **cup), match(4, 10, 11, **cup)]
    landing.write("fixtures", [(1, 1, 2030, minute(1), body(*docs))])
    spark.createDataFrame([(1, "Cup", None, "Cup", [2030])], "league_id long, name string, country string, kind string, seasons array<int>").write.parquet(f"{landing.root}/competitions.parquet")
    links = {r.fixture_id: (r.home_next_id, r.away_next_id) for r in batch.knockout_bracket(spark, landing.root).collect()}
    assert links == {1: (3, 2), 2: (None, None), 3: (None, None), 4: (None, None)}
