"""Default parameters of the jobs.

The defaults describe the tournament the feeds are polled for: one national cup
(league 1, season 2022), the knockout cut-off on its fixture ids and a
leaderboard of twenty.
"""

# Competition and season polled by default.
DEFAULT_LEAGUE = 1
DEFAULT_SEASON = 2022

# First knockout fixture id; compared as text by default.
KNOCKOUT_CUTOFF = "855795"

# Size of the served scorers leaderboard.
LEADERBOARD_SIZE = 20

# The only status that counts as a finished match in the reports.
FINISHED_STATUSES = ("FT",)

# Short status codes of a fixture that is being played.
IN_PLAY_STATUSES = ("1H", "HT", "2H", "ET", "P")

# Feed names and the landing table each one is read from.
FEED_TABLES = {
    "fixtures": "fixture_calls",
    "standings": "standing_calls",
    "squads": "squad_calls",
    "players": "player_calls",
}
FEEDS = tuple(FEED_TABLES)
