"""Plain Python versions of the raw stores, for tests that compute a result a second way from the landing tables."""

import json
from collections import defaultdict

import pyarrow.parquet as pq

from matchday.config import FEED_TABLES

ID_FIELD = {"fixtures": "fixture", "players": "player"}


def whole(value):
    """The value if it is a JSON integer, else None."""
    return value if type(value) is int else None


def at(doc, *path):
    for key in path:
        doc = doc.get(key) if isinstance(doc, dict) else None
    return doc


def response(body, feed):
    """The documents of a call, or None if it is rejected."""
    try:
        parsed = json.loads(body) if body is not None else None
    except ValueError:
        return None
    if not isinstance(parsed, dict) or "response" not in parsed or not isinstance(parsed["response"] or [], list):
        return None
    docs = parsed["response"] or []
    field = ID_FIELD.get(feed)
    if field and any(whole(at(d, field, "id")) is None or not -2**31 <= d[field]["id"] < 2**31 for d in docs):
        return None
    return docs


def calls(folder, feed, table=None):
    """Distinct valid calls with their documents as ``docs``, by poll_id."""
    rows = {r["poll_id"]: r for r in pq.read_table(f"{folder}/{table or FEED_TABLES[feed]}.parquet").to_pylist()}
    found = []
    for _, row in sorted(rows.items()):
        docs = response(row.pop("body"), feed)
        if docs is not None:
            found.append(row | {"docs": docs})
    return found


def stores(folder):
    """Current documents: fixtures by id, standings by league and season, squads by team, players by team and id."""
    fixtures, standings, squads, players = {}, {}, {}, {}
    for call in calls(folder, "fixtures"):
        fixtures.update((doc["fixture"]["id"], doc) for doc in call["docs"])
    for call in calls(folder, "standings"):
        if call["docs"]:
            standings[call["league"], call["season"]] = call["docs"]
    for call in calls(folder, "squads"):
        if call["docs"]:
            squads[call["team_id"]] = call["docs"][0]
    for call in calls(folder, "players"):
        players.update(((call["team_id"], doc["player"]["id"]), doc) for doc in call["docs"])
    return fixtures, standings, squads, players


def entries(docs):
    """Team entries of standings documents, in document order."""
    return [e for doc in docs for group in at(doc, "league", "standings") or [] for e in group or [] if isinstance(e, dict)]


def goals(doc, side):
    value = at(doc, "goals", side)
    return None if value is None else int(value)


def outcome(doc):
    """1 for a home win, -1 for an away win, else 0."""
    home, away = goals(doc, "home"), goals(doc, "away")
    return 0 if home is None or away is None else (home > away) - (home < away)


def finished(doc):
    return at(doc, "fixture", "status", "short") == "FT"


def counted(values):
    found = defaultdict(int)
    for value in values:
        found[value] += 1
    return found


def goal_timeline(calls):
    """Goals that stand, by the first document that shows them: (fixture, side, number, poll_id, seq, fetched_at, minute)."""
    seen = defaultdict(list)
    for call in calls:
        for seq, doc in enumerate(call["docs"]):
            for side in ("home", "away"):
                if goals(doc, side) is not None:
                    minute = whole(at(doc, "fixture", "status", "elapsed"))
                    seen[doc["fixture"]["id"], side].append((call["poll_id"], seq, call["fetched_at"], minute, goals(doc, side)))
    found = []
    for key, shown in seen.items():
        shown.sort(key=lambda s: s[:2])
        found += [(*key, n, *next(s for s in shown if s[4] >= n)[:4]) for n in range(1, shown[-1][4] + 1)]
    return found
