"""Declared schemas of the landing tables, the raw stores and the documents.

Nothing is inferred: every read and every JSON parse names its schema, so a
change in the feed shows up as NULLs in the affected field, never as a silently
different table.
"""

# Landing tables: one row per API call, the response kept as raw text.
LANDING = {
    "fixtures": "poll_id bigint, league int, season int, fetched_at timestamp_ntz, body string",
    "standings": "poll_id bigint, league int, season int, fetched_at timestamp_ntz, body string",
    "squads": "poll_id bigint, team_id int, fetched_at timestamp_ntz, body string",
    "players": "poll_id bigint, team_id int, season int, page int, fetched_at timestamp_ntz, body string",
}

TRACKED_TEAMS = "league_id int, season int, team_id int, team_name string, added_at timestamp_ntz"
COMPETITIONS = "league_id bigint, name string, country string, kind string, seasons array<int>"

# Raw stores, one per feed.
RAW_FIXTURES = "fixture_id int, poll_id bigint, seq int, fetched_at timestamp_ntz, data string"
RAW_STANDINGS = "league int, season int, poll_id bigint, seq int, fetched_at timestamp_ntz, data string"
RAW_SQUADS = "team_id int, poll_id bigint, fetched_at timestamp_ntz, data string"
RAW_PLAYERS = "team_id int, player_id int, poll_id bigint, seq int, fetched_at timestamp_ntz, data string"

# Envelope of every call. A body that is not one JSON object, or whose response
# is neither an array nor null, lands in _corrupt_record.
ENVELOPE = "response array<string>, _corrupt_record string"
ENVELOPE_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt_record", "allowSingleQuotes": "false"}

# Entity keys read while loading; JSON integers only, so a quoted id is NULL.
FIXTURE_KEY = "fixture struct<id: bigint>"
PLAYER_KEY = "player struct<id: bigint>"

# Documents as the flattening reads them. Leaves read as text keep the JSON
# text of numbers and the characters of strings.
FIXTURE_DOC = (
    "fixture struct<id: string, date: string, status: struct<short: string>>, "
    "teams struct<home: struct<name: string>, away: struct<name: string>>, "
    "goals struct<home: string, away: string>"
)
PLAYER_DOC = (
    "player struct<id: string, name: string, nationality: string, age: string>, "
    "statistics array<struct<team: struct<name: string>, goals: struct<total: string>, "
    "games: struct<rating: string>>>"
)
STANDING_ENTRY = (
    "struct<rank: int, `group`: string, points: int, goalsDiff: int, "
    "team: struct<id: int, name: string>, "
    "`all`: struct<played: int, win: int, draw: int, lose: int>>"
)
STANDINGS_DOC = f"league struct<standings: array<array<{STANDING_ENTRY}>>>"
# players is kept as text and parsed on its own, so that a single object in
# place of the array still counts as one element.
SQUAD_DOC = "team struct<id: string, name: string>, players string"
SQUAD_PLAYERS = "array<struct<id: int, name: string, age: int, number: int, position: string>>"

# Numbers and ids of a match; JSON integers only.
MATCH_DOC = (
    "fixture struct<timestamp: bigint, status: struct<short: string>>, "
    "league struct<id: int, season: int, round: string>, "
    "teams struct<home: struct<id: int>, away: struct<id: int>>, "
    "goals struct<home: string, away: string>"
)

# The parts of each feed's document that name a team.
TEAM = "struct<id: int, name: string>"
FIXTURE_TEAMS = f"teams struct<home: {TEAM}, away: {TEAM}>"
SQUAD_TEAM = f"team {TEAM}"
PLAYER_TEAMS = f"statistics array<struct<team: {TEAM}>>"

# A player document with its statistics entries kept as text, and one such entry.
PLAYER_STATISTICS = "player struct<name: string>, statistics array<string>"
STATISTICS_ENTRY = (
    "league struct<id: int, name: string, season: int>, "
    "games struct<position: string, appearences: int, minutes: int, rating: string>, "
    "goals struct<total: int, assists: int>, cards struct<yellow: int, red: int>"
)

# What a poll shows of a match's score.
SCORE_DOC = "fixture struct<status: struct<elapsed: int>>, goals struct<home: string, away: string>"
