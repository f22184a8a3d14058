"""Read-only queries over a folder of landing tables.

Every function takes ``(spark, tables_dir, ...)`` and returns a lazy DataFrame
whose plan starts at the Parquet scans of the landing tables. Bodies are parsed
once per plan; raw stores are computed on the fly (see ``matchday.plans.jobs``
for the jobs that store them).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import FEEDS, KNOCKOUT_CUTOFF, LEADERBOARD_SIZE
from matchday.operators import approx, audit, backlog, boards, flatten, history, matches, profile, quality, ratings, raw, reports, squads, staging, teams
from matchday.operators.unwrap import first_documents
from matchday.operators.unwrap import response_unwrap as _unwrap
from matchday.operators.validate import call_stats, check_calls, rejected_calls
from matchday.sources.landing import read_calls, read_competitions, read_live_calls, read_tracked_teams


def checked(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    return check_calls(read_calls(spark, tables_dir, feed), feed)


def _union(frames):
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# ---- validation and unwrapping -------------------------------------------------

def validate_calls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _union([rejected_calls(checked(spark, tables_dir, feed)) for feed in FEEDS])


def response_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _unwrap({feed: checked(spark, tables_dir, feed) for feed in ("fixtures", "standings", "players")})


# ---- raw stores -----------------------------------------------------------------

def raw_fixtures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_fixtures(checked(spark, tables_dir, "fixtures"))


def raw_standings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_standings(checked(spark, tables_dir, "standings"))


def raw_standings_whole_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_standings_whole_table(checked(spark, tables_dir, "standings"))


def raw_squads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_squads(checked(spark, tables_dir, "squads"))


def raw_players(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.load_players(checked(spark, tables_dir, "players"))


def players_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.players_upsert(checked(spark, tables_dir, "players"))


def players_insert_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw.players_insert_absent(checked(spark, tables_dir, "players"))


# ---- entity tables ------------------------------------------------------------------

def flatten_fixtures(spark, tables_dir):
    return flatten.flatten_fixtures(raw_fixtures(spark, tables_dir))


def flatten_players(spark, tables_dir):
    """Flat players of every appended document, repeated deliveries once.

    Flattening is per document, so it runs before the deduplication: the
    shuffle that collapses repeated calls carries seven short text columns
    instead of whole JSON documents.
    """
    docs = raw.player_rows(checked(spark, tables_dir, "players"))
    flat = flatten.flatten_players(docs, keep=["poll_id", "seq"])
    return flat.dropDuplicates(["poll_id", "seq"]).drop("poll_id", "seq")


def flatten_standings(spark, tables_dir):
    return flatten.flatten_standings(raw_standings(spark, tables_dir))


def flatten_squads(spark, tables_dir):
    return flatten.flatten_squads(raw_squads(spark, tables_dir))


def clean_fixtures(spark, tables_dir):
    return staging.clean_fixtures(flatten_fixtures(spark, tables_dir))


def clean_players(spark, tables_dir):
    return staging.clean_players(flatten_players(spark, tables_dir))


def clean_squads(spark, tables_dir):
    return staging.clean_squads(flatten_squads(spark, tables_dir))


def clean_standings(spark, tables_dir):
    return staging.clean_standings(flatten_standings(spark, tables_dir))


def staging_tables(spark, tables_dir) -> dict[str, DataFrame]:
    return {
        "stg_fixtures": clean_fixtures(spark, tables_dir),
        "stg_players": clean_players(spark, tables_dir),
        "stg_squads": clean_squads(spark, tables_dir),
        "stg_standings": clean_standings(spark, tables_dir),
    }


# ---- reports ------------------------------------------------------------------------

def match_results(spark, tables_dir):
    return reports.match_results(clean_fixtures(spark, tables_dir))


def knockout_results(spark, tables_dir, cutoff: str = KNOCKOUT_CUTOFF):
    return reports.knockout_results(match_results(spark, tables_dir), cutoff)


def knockout_results_numeric(spark, tables_dir, cutoff: int = int(KNOCKOUT_CUTOFF)):
    return reports.knockout_results(match_results(spark, tables_dir), cutoff, numeric=True)


def top_scorers(spark, tables_dir):
    return reports.top_scorers(clean_players(spark, tables_dir))


def top_scorers_current(spark, tables_dir):
    current = raw.players_upsert(checked(spark, tables_dir, "players"))
    return reports.top_scorers(staging.clean_players(flatten.flatten_players(current)))


def team_stats(spark, tables_dir):
    return reports.team_stats(clean_squads(spark, tables_dir))


def group_standings(spark, tables_dir):
    return reports.group_standings(clean_standings(spark, tables_dir))


# ---- boards -------------------------------------------------------------------------

def match_timeline(spark, tables_dir):
    return boards.timeline(match_results(spark, tables_dir))


def knockout_timeline(spark, tables_dir, cutoff: str = KNOCKOUT_CUTOFF):
    return boards.timeline(knockout_results(spark, tables_dir, cutoff))


def scorer_top_k(spark, tables_dir, k: int = LEADERBOARD_SIZE):
    return boards.scorer_top_k(top_scorers(spark, tables_dir), k)


def scorer_places(spark, tables_dir, k: int = LEADERBOARD_SIZE):
    return boards.scorer_places(scorer_top_k(spark, tables_dir, k))


def scorer_labels(spark, tables_dir):
    return boards.scorer_labels(top_scorers(spark, tables_dir))


def scorer_board(spark, tables_dir, k: int = LEADERBOARD_SIZE):
    return boards.scorer_board(top_scorers(spark, tables_dir), k)


def group_top_two(spark, tables_dir):
    return boards.group_top_two(group_standings(spark, tables_dir))


def group_tables(spark, tables_dir):
    return boards.group_tables(group_top_two(spark, tables_dir))


def match_scorelines(spark, tables_dir):
    return boards.match_scorelines(match_results(spark, tables_dir))


def matches_board(spark, tables_dir):
    return boards.matches_board(match_results(spark, tables_dir))


def knockout_board(spark, tables_dir, cutoff: str = KNOCKOUT_CUTOFF):
    return boards.knockout_board(match_results(spark, tables_dir), cutoff)


# ---- quality --------------------------------------------------------------------------

def check_unique(spark, tables_dir):
    return quality.check_unique(staging_tables(spark, tables_dir))


def check_not_null(spark, tables_dir):
    return quality.check_not_null(staging_tables(spark, tables_dir))


def quality_report(spark, tables_dir):
    stg = staging_tables(spark, tables_dir)
    return quality.quality_report(quality.check_not_null(stg), quality.check_unique(stg))


def cast_failures(spark, tables_dir):
    return quality.cast_failures(flatten_fixtures(spark, tables_dir), flatten_players(spark, tables_dir))


# ---- audits ---------------------------------------------------------------------------

def stats_by_feed(spark, tables_dir) -> dict[str, DataFrame]:
    return {feed: call_stats(checked(spark, tables_dir, feed), feed) for feed in FEEDS}


def duplicate_calls(spark, tables_dir):
    return audit.duplicate_calls({feed: read_calls(spark, tables_dir, feed) for feed in FEEDS})


def feed_freshness(spark, tables_dir):
    return audit.feed_freshness(stats_by_feed(spark, tables_dir))


def poll_outcomes(spark, tables_dir):
    return audit.poll_outcomes(stats_by_feed(spark, tables_dir))


def load_counts(spark, tables_dir):
    return audit.load_counts(stats_by_feed(spark, tables_dir))


def tracked_team_coverage(spark, tables_dir):
    return audit.tracked_team_coverage(
        read_tracked_teams(spark, tables_dir),
        call_stats(checked(spark, tables_dir, "squads"), "squads"),
        call_stats(checked(spark, tables_dir, "players"), "players"),
    )


def poll_backlog(spark, tables_dir):
    """Requests that the next poll must repeat or make for the first time."""
    calls = {feed: read_calls(spark, tables_dir, feed) for feed in FEEDS}
    calls["players"] = backlog.with_page_total(calls["players"])
    return backlog.poll_backlog(read_tracked_teams(spark, tables_dir), {feed: check_calls(c, feed) for feed, c in calls.items()})


def feed_profile(spark, tables_dir):
    """Fields of all four feeds by path and type, from every body that is one JSON object."""
    parts = []
    for feed in FEEDS:
        calls = check_calls(read_calls(spark, tables_dir, feed).withColumn("text", F.col("body")), feed)
        objects = calls.filter("reason IS NULL OR reason NOT IN ('null_body', 'bad_json')").withColumnRenamed("text", "body")
        parts.append(profile.feed_profile(objects, feed))
    return _union(parts)


# ---- histories and estimates -----------------------------------------------------------

def fixture_state_changes(spark, tables_dir):
    return history.fixture_state_changes(checked(spark, tables_dir, "fixtures"))


def fixture_status_durations(spark, tables_dir):
    live = check_calls(read_live_calls(spark, tables_dir), "fixtures")
    return history.fixture_status_durations(history.fixture_state_changes(live))


def player_goal_deltas(spark, tables_dir):
    return history.player_goal_deltas(raw.player_rows(checked(spark, tables_dir, "players")))


def team_rank_history(spark, tables_dir):
    return history.team_rank_history(checked(spark, tables_dir, "standings"))


def squad_history(spark, tables_dir):
    return squads.squad_history(raw.squad_rows(checked(spark, tables_dir, "squads")))


def team_stats_approx(spark, tables_dir):
    return approx.team_stats_approx(clean_squads(spark, tables_dir))


def distinct_players_approx(spark, tables_dir):
    return approx.distinct_players_approx(raw_players(spark, tables_dir))


# ---- teams, players and competitions by id ----------------------------------------------

def all_matches(spark, tables_dir):
    return matches.matches(raw_fixtures(spark, tables_dir))


def knockout_bracket(spark, tables_dir):
    return matches.knockout_bracket(all_matches(spark, tables_dir), read_competitions(spark, tables_dir))


def standings_from_matches(spark, tables_dir):
    return matches.standings_from_matches(all_matches(spark, tables_dir), raw_standings(spark, tables_dir))


def team_ratings(spark, tables_dir):
    """Ratings of all teams on one scale, by results and the strength of opponents."""
    return ratings.team_ratings(all_matches(spark, tables_dir))


def team_directory(spark, tables_dir):
    mentions = teams.team_mentions(
        raw_fixtures(spark, tables_dir), raw_standings(spark, tables_dir), raw_squads(spark, tables_dir), players_upsert(spark, tables_dir)
    )
    return teams.team_directory(mentions)


def player_season_stats(spark, tables_dir):
    return teams.player_season_stats(players_upsert(spark, tables_dir))


def team_sheets(spark, tables_dir):
    return teams.team_sheets(raw_squads(spark, tables_dir), players_upsert(spark, tables_dir))


# ---- documents before any merge ---------------------------------------------------------

def response_first(spark, tables_dir):
    """``response[0]`` of every valid squads call that has one, repeated calls once."""
    docs = first_documents(checked(spark, tables_dir, "squads"))
    return docs.select("feed", "poll_id", "team_id", "fetched_at", "doc").dropDuplicates(["poll_id"])


def raw_keyed(spark, tables_dir):
    """Documents of all four feeds with the key their store uses, before any merge.

    key: ``fixture.id`` for fixtures, ``player.id`` for players (stored with the
    requested team), the requested team for squads, none for standings (a
    snapshot per league and season). Repeated calls once.
    """
    c = {feed: checked(spark, tables_dir, feed) for feed in ("fixtures", "standings", "squads", "players")}
    cols = ["feed", "key", "team_id", "poll_id", "seq", "fetched_at", "data"]
    fixtures = raw.fixture_rows(c["fixtures"]).select(
        F.lit("fixtures").alias("feed"), F.col("fixture_id").alias("key"), F.lit(None).cast("int").alias("team_id"),
        "poll_id", "seq", "fetched_at", "data",
    )
    standings = raw.standing_rows(c["standings"]).select(
        F.lit("standings").alias("feed"), F.lit(None).cast("int").alias("key"), F.lit(None).cast("int").alias("team_id"),
        "poll_id", "seq", "fetched_at", "data",
    )
    squads = raw.squad_rows(c["squads"]).select(
        F.lit("squads").alias("feed"), F.col("team_id").alias("key"), "team_id",
        "poll_id", F.lit(0).alias("seq"), "fetched_at", "data",
    )
    players = raw.player_rows(c["players"]).select(
        F.lit("players").alias("feed"), F.col("player_id").alias("key"), "team_id",
        "poll_id", "seq", "fetched_at", "data",
    )
    parts = [p.select(*cols).dropDuplicates(["poll_id", "seq"]) for p in (fixtures, standings, squads, players)]
    return _union(parts)
