"""Squad history, open requests and feed fields against plain Python versions over whole landing tables."""

import json
import re
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from matchday.config import FEED_TABLES
from matchday.operators.profile import fields_of, members
from matchday.plans import batch

from .cases import at as minute
from .conftest import body
from .plain import at, calls, response, whole


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def history(squad_calls):
    lists = defaultdict(list)
    for call in squad_calls:
        players = at(call["docs"][0], "players") if call["docs"] else None
        players = [players] if isinstance(players, dict) else players or []
        ids = {whole(at(p, "id")) for p in players} - {None}
        if ids:
            lists[call["team_id"]].append((call["poll_id"], call["fetched_at"], ids))
    seen = sorted((poll, team, ids) for team, polls in lists.items() for poll, _, ids in polls)
    found = []
    for team, polls in lists.items():
        for player in set().union(*(ids for _, _, ids in polls)):
            run = []
            for poll, time, ids in [*polls, (None, None, set())]:
                if player in ids:
                    run.append((poll, time))
                elif run:
                    before = [t for p, t, i in seen if p < run[0][0] and t != team and player in i]
                    found.append((team, player, *run[0], run[-1][1], len(run), time, before[-1] if before else None))
                    run = []
    return sorted(found, key=repr)


def test_squad_history(spark, folder):
    assert rows(batch.squad_history(spark, folder)) == history(calls(folder, "squads"))


def test_squad_history_over_gaps_and_moves(spark, landing, monkeypatch):
    squad = lambda *ids: body({"team": {"id": 0}, "players": [{"id": i} for i in ids]})
    polls = [(1, 7, squad(1, 2)), (2, 8, squad(3)), (3, 7, squad(2)), (4, 8, squad(1, 3, 3)), (5, 7, squad()), (6, 7, squad(1, None)), (7, 8, squad(1)), (7, 8, squad(1)), (8, 7, squad(1)), (9, 7, squad(2))]
    landing.write("squads", [(poll, team, minute(poll), text) for poll, team, text in polls])
    expected = [
        (7, 1, 1, minute(1), minute(1), 1, minute(3), None), (7, 1, 6, minute(6), minute(8), 2, minute(9), 8),
        (7, 2, 1, minute(1), minute(3), 2, minute(6), None), (7, 2, 9, minute(9), minute(9), 1, None, None),
        (8, 1, 4, minute(4), minute(7), 2, None, 7), (8, 3, 2, minute(2), minute(4), 2, minute(7), None),
    ]
    for size in (100_000, 3, 1):  # the result does not depend on how calls are sliced
        monkeypatch.setattr("matchday.operators.squads.SLICE", size)
        assert rows(batch.squad_history(spark, landing.root)) == sorted(expected, key=repr)


def test_poll_backlog(spark, folder):
    tracked = pq.read_table(f"{folder}/tracked_teams.parquet").to_pylist()
    made, pages = defaultdict(dict), {}
    for feed, table in FEED_TABLES.items():
        for r in sorted(pq.read_table(f"{folder}/{table}.parquet").to_pylist(), key=lambda r: r["poll_id"]):
            docs = response(r["body"], feed)
            request = (feed, *(r.get(c) for c in ("league", "season", "team_id", "page")))
            made[request][r["poll_id"]] = ("rejected" if docs is None else "usable" if docs else "empty", r["fetched_at"])
            if feed == "players" and docs:
                pages[r["team_id"], r["season"]] = whole(at(json.loads(r["body"]), "paging", "total")) or 1
    owed = set()
    for t in tracked:
        owed |= {(feed, t["league_id"], t["season"], None, None) for feed in ("fixtures", "standings")} | {("squads", None, None, t["team_id"], None)}
        owed |= {("players", None, t["season"], t["team_id"], page + 1) for page in range(max(1, pages.get((t["team_id"], t["season"]), 1)))}
    expected = []
    for request in owed:
        answers = list(made[request].values())
        good = [i for i, (state, _) in enumerate(answers) if state == "usable"]
        if not answers or answers[-1][0] != "usable":
            expected.append((*request, answers[-1][0] if answers else "never_polled", len(answers) - (good[-1] + 1 if good else 0), answers[good[-1]][1] if good else None))
    assert rows(batch.poll_backlog(spark, folder)) == sorted(expected, key=repr)


def test_fields_of_a_body():
    text = '{"a": {"b": [1, 2.0, [], {"B": null}]}, "a": 1e3, "c.d": {}, "": true, "n": -7}'
    assert fields_of(text) == {
        ("a", "object"): 1, ("a.b", "array"): 1, ("a.b[]", "integer"): 1, ("a.b[]", "decimal"): 1, ("a.b[]", "array"): 1, ("a.b[]", "object"): 1,
        ("a.b[].B", "null"): 1, ("a", "decimal"): 1, ("c.d", "object"): 1, ("", "boolean"): 1, ("n", "integer"): 1,
    }


def test_values_of_one_path_are_gathered_from_all_objects():
    assert dict(members("a[].", [(("id", 1), ("x", None), ("id", 2)), (), (("id", "3"),)])) == {"a[].id": [1, 2, "3"], "a[].x": [None]}


def test_fields_of_many_documents():
    # made-up documents: one field with several types, keys that look like paths, numbers too long to convert, nested lists
    long = "9" * 5000
    documents = f'{{"id": {long}}}, {{"id": "1", "id": {long}.5}}, {{"id": {{"": {{"x": [[], [1]]}}}}}}, null, [{{"id": 2}}], {{}}'
    assert fields_of(f'{{"r": [{documents}], "r[].id": 3, "": {{"": 0}}}}') == {
        ("r", "array"): 1, ("r[]", "object"): 4, ("r[]", "null"): 1, ("r[]", "array"): 1, ("r[][]", "object"): 1, ("r[][].id", "integer"): 1,
        ("r[].id", "integer"): 2, ("r[].id", "string"): 1, ("r[].id", "decimal"): 1, ("r[].id", "object"): 1,
        ("r[].id.", "object"): 1, ("r[].id..x", "array"): 1, ("r[].id..x[]", "array"): 2, ("r[].id..x[][]", "integer"): 1,
        ("", "object"): 1, (".", "integer"): 1,
    }


def test_feed_profile(spark, folder):
    found = {}
    for feed, table in FEED_TABLES.items():
        for r in {r["poll_id"]: r for r in pq.read_table(f"{folder}/{table}.parquet").to_pylist()}.values():
            try:
                parsed = json.loads(r["body"] or "")
            except ValueError:
                continue
            if isinstance(parsed, dict):
                for (path, kind), n in fields_of(r["body"]).items():
                    old = found.get((feed, path, kind), (0, 0, r["fetched_at"], r["fetched_at"]))
                    found[feed, path, kind] = (old[0] + n, old[1] + 1, min(old[2], r["fetched_at"]), max(old[3], r["fetched_at"]))
    got = batch.feed_profile(spark, folder)
    assert rows(got) == sorted(((*key, *value) for key, value in found.items()), key=repr)
    assert any(re.fullmatch(r"response\[\]\.fixture\.id", path) for _, path, _ in found)
