"""Reports of one competition and season, and of every competition at once.

The plain reports group by bare names, which is right for an archive of a single
competition. Over an archive of many competitions the same reports are either
scoped (only the calls of one league and season and its tracked teams are
loaded) or labelled with their competition so that same-named groups stay
apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchday.config import DEFAULT_LEAGUE, DEFAULT_SEASON, FEEDS, KNOCKOUT_CUTOFF
from matchday.operators import boards, flatten, merge, raw, reports, staging
from matchday.operators.scope import competition_scope as _scope
from matchday.operators.scope import scope_calls, tracked_team_ids
from matchday.operators.unwrap import documents
from matchday.operators.validate import check_calls
from matchday.plans import jobs
from matchday.sources.landing import read_calls, read_tracked_teams


def scoped_calls(spark: SparkSession, tables_dir: str, league: int, season: int) -> dict[str, DataFrame]:
    """Landing rows of the four feeds selected for one competition and season."""
    teams = tracked_team_ids(read_tracked_teams(spark, tables_dir), league, season)
    return {
        feed: scope_calls(read_calls(spark, tables_dir, feed), feed, league, season, teams if feed in ("squads", "players") else None)
        for feed in FEEDS
    }


def competition_scope(spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    calls = {feed: read_calls(spark, tables_dir, feed) for feed in FEEDS}
    return _scope(calls, read_tracked_teams(spark, tables_dir), league, season)


def _checked(spark, tables_dir, feed, league, season):
    teams = None
    if feed in ("squads", "players"):
        teams = tracked_team_ids(read_tracked_teams(spark, tables_dir), league, season)
    return check_calls(scope_calls(read_calls(spark, tables_dir, feed), feed, league, season, teams), feed)


def match_results_scoped(spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    store = raw.load_fixtures(_checked(spark, tables_dir, "fixtures", league, season))
    return reports.match_results(staging.clean_fixtures(flatten.flatten_fixtures(store)))


def knockout_results_scoped(
    spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON, cutoff: str = KNOCKOUT_CUTOFF
):
    return reports.knockout_results(match_results_scoped(spark, tables_dir, league, season), cutoff)


def group_standings_scoped(spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    store = raw.load_standings(_checked(spark, tables_dir, "standings", league, season))
    return reports.group_standings(staging.clean_standings(flatten.flatten_standings(store)))


def top_scorers_scoped(spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    store = raw.load_players(_checked(spark, tables_dir, "players", league, season))
    return reports.top_scorers(staging.clean_players(flatten.flatten_players(store)))


def team_stats_scoped(spark, tables_dir, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    store = raw.load_squads(_checked(spark, tables_dir, "squads", league, season))
    return reports.team_stats(staging.clean_squads(flatten.flatten_squads(store)))


def match_results_by_competition(spark, tables_dir):
    """Finished-match results of every competition, labelled with the league and season of the winning call."""
    checked = check_calls(read_calls(spark, tables_dir, "fixtures"), "fixtures")
    rows = documents(checked).select(
        F.col("id").cast("int").alias("fixture_id"), "poll_id", "seq", "fetched_at",
        F.col("doc").alias("data"), "league", "season",
    )
    store = merge.latest_per_key(rows, ["fixture_id"])
    flat = flatten.flatten_fixtures(store, keep=["league", "season"])
    return reports.match_results(staging.clean_fixtures(flat, keep=["league", "season"]), keep=["league", "season"])


def group_standings_by_competition(spark, tables_dir):
    """Group standings of every (league, season) snapshot, ordered by league and season first."""
    store = raw.load_standings(check_calls(read_calls(spark, tables_dir, "standings"), "standings"))
    flat = flatten.flatten_standings(store, keep=["league", "season"])
    stg = staging.clean_standings(flat, keep=["league", "season"])
    return stg.select("league", "season", *reports.STANDINGS_COLUMNS).orderBy(
        F.col("league").asc_nulls_last(), F.col("season").asc_nulls_last(), *reports.standings_order()
    )


def competition_refresh(spark, tables_dir, out_dir: str, league: int = DEFAULT_LEAGUE, season: int = DEFAULT_SEASON):
    """The daily job of one competition: load its scoped calls, flatten, clean and publish."""
    return jobs.refresh(spark, scoped_calls(spark, tables_dir, league, season), out_dir)


def team_form(spark, tables_dir, last: int = 5):
    """Recent form of every team in every competition, from the labelled match results."""
    return boards.team_form(match_results_by_competition(spark, tables_dir), last)
