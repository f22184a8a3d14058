"""Hand-written feed documents used by several tests. Every name and value is made up."""

from datetime import datetime

FIXTURE_DOCS = [
    {"fixture": {"id": 855794, "date": "2030-06-01T16:00:00+00:00", "status": {"short": "FT"}},
     "teams": {"home": {"name": "Alder"}, "away": {"name": "Birch"}}, "goals": {"home": 10, "away": 2}},
    {"fixture": {"id": 855795, "date": "2030-06-01T18:00:00+03:00", "status": {"short": "FT"}},
     "teams": {"home": {"name": "Cedar"}, "away": {"name": "Elm"}}, "goals": {"home": 0, "away": 1}},
    {"fixture": {"id": 855796, "date": "2030-06-02T16:00:00+00:00", "status": {"short": "PEN"}},
     "teams": {"home": {"name": "Alder"}, "away": {"name": "Elm"}}, "goals": {"home": 1, "away": 1}},
    {"fixture": {"id": 1000000, "date": "2030-06-03T16:00:00+00:00", "status": {"short": "FT"}},
     "teams": {"home": {"name": "Birch"}, "away": {"name": "Cedar"}}, "goals": {"home": 2, "away": 2}},
    {"fixture": {"id": 9, "status": {"short": "FT"}},
     "teams": {"home": {"name": "Elm"}, "away": {"name": "Birch"}}, "goals": {"home": 3, "away": None}},
]

PLAYER_DOCS = [
    {"player": {"id": 1, "name": "Ash", "nationality": "North", "age": 24},
     "statistics": [{"team": {"name": "Alder"}, "goals": {"total": 2}, "games": {"rating": "7.125"}},
                    {"team": {"name": "Other"}, "goals": {"total": 50}}]},
    {"player": {"id": 2, "name": "Ash", "nationality": "North", "age": 31},
     "statistics": [{"team": {"name": "Alder"}, "goals": {"total": 1}, "games": {"rating": "6.666666"}}]},
    {"player": {"id": 3, "name": "Bay", "age": 20}, "statistics": [{"team": {"name": "Birch"}, "goals": {"total": 1}}]},
    {"player": {"id": 4, "name": "Cy", "nationality": "South", "age": 28},
     "statistics": [{"team": {"name": "Cedar"}, "goals": {"total": 0}}]},
    {"player": {"id": 5, "name": "Dale", "nationality": "South", "age": 22}, "statistics": []},
    {"player": {"id": 6, "name": None, "nationality": "West", "age": 26},
     "statistics": [{"team": {"name": "Elm"}, "goals": {"total": 9}}]},
]

STANDINGS_DOCS = [
    {"league": {"standings": [[
        {"rank": 2, "group": "Group A", "points": 4, "goalsDiff": 0, "team": {"id": 3, "name": "Cedar"},
         "all": {"played": 3, "win": 1, "draw": 1, "lose": 1}},
        {"rank": 1, "group": "Group A", "points": 9, "goalsDiff": 5, "team": {"id": 1, "name": "Alder"},
         "all": {"played": 3, "win": 3, "draw": 0, "lose": 0}},
        {"rank": 2, "group": "Group A", "points": 4, "goalsDiff": 0, "team": {"id": 2, "name": "Birch"},
         "all": {"played": 3, "win": 1, "draw": 1, "lose": 1}},
        {"rank": "4", "group": "Group A", "points": 0, "goalsDiff": -5, "team": {"id": 4, "name": "Elm"}},
    ], None, []]}},
    {"league": {}},
]

SQUAD_DOCS = [
    {"team": {"id": 1, "name": "Alder"}, "players": [
        {"id": 1, "name": "Ash", "age": 24, "number": 9, "position": "Attacker"},
        {"id": 1, "name": "Ash", "age": 24, "number": 9, "position": "Attacker"},
        {"id": None, "name": "Fern", "position": "Defender"},
        {"id": 8, "name": "Glen", "position": None},
        {"id": 9, "name": None, "position": "Goalkeeper"}]},
    {"team": {"id": 2, "name": "Birch"}, "players": []},
    {"team": {"id": 3, "name": "Cedar"}, "players": {"id": 4, "name": "Cy", "position": "Defender"}},
]

T0 = datetime(2030, 6, 1, 12, 0, 0)


def at(minutes):
    from datetime import timedelta

    return T0 + timedelta(minutes=minutes)
