"""The five reports: match results, knockout results, group standings, top scorers, team stats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.config import FINISHED_STATUSES, KNOCKOUT_CUTOFF

RESULT_COLUMNS = ["fixture_id", "match_date", "home_team", "away_team", "home_goals", "away_goals", "result"]
STANDINGS_COLUMNS = [
    "group_name", "rank", "team_name", "played", "wins", "draws", "losses", "points", "goals_difference",
]
SCORER_KEY = ["name", "nationality", "team"]


def result_of(home_goals, away_goals):
    """'Home Win', 'Away Win', otherwise 'Draw' (so a NULL score is a draw)."""
    return (
        F.when(home_goals > away_goals, F.lit("Home Win"))
        .when(away_goals > home_goals, F.lit("Away Win"))
        .otherwise(F.lit("Draw"))
    )


def match_results(
    stg_fixtures: DataFrame, statuses: Sequence[str] = FINISHED_STATUSES, keep: Sequence[str] = ()
) -> DataFrame:
    """Finished matches (status exactly one of ``statuses``) with their result."""
    finished = stg_fixtures.filter(F.col("status").isin(list(statuses)))
    return finished.select(
        *keep,
        *RESULT_COLUMNS[:-1], result_of(F.col("home_goals"), F.col("away_goals")).alias("result")
    )


def knockout_filter(fixture_id, cutoff=KNOCKOUT_CUTOFF, numeric: bool = False):
    """Fixture ids from the cut-off onward.

    By default the id text is compared with the cut-off text by code point, so
    '9' is in and '1000000' is out; ``numeric=True`` compares integers instead.
    """
    if numeric:
        return fixture_id.try_cast("bigint") >= F.lit(int(cutoff)).cast("bigint")
    return fixture_id >= F.lit(str(cutoff))


def knockout_results(results: DataFrame, cutoff=KNOCKOUT_CUTOFF, numeric: bool = False) -> DataFrame:
    return results.filter(knockout_filter(F.col("fixture_id"), cutoff, numeric))


def top_scorers(stg_players: DataFrame) -> DataFrame:
    """Goal totals per (name, nationality, team), totals above 0, highest first.

    Ties are broken by name, nationality and team ascending with NULLs last.
    """
    totals = stg_players.groupBy(*SCORER_KEY).agg(F.sum("goals").alias("total_goals"))
    return totals.filter(F.col("total_goals") > 0).orderBy(*scorer_order())


def scorer_order():
    return [F.col("total_goals").desc()] + [F.col(c).asc_nulls_last() for c in SCORER_KEY]


def team_stats(stg_squads: DataFrame) -> DataFrame:
    """Per team name: listed players with an id, and distinct non-NULL positions."""
    return (
        stg_squads.groupBy("team_name")
        .agg(
            F.count("player_id").alias("total_players"),
            F.count_distinct("position").alias("positions_count"),
        )
        .orderBy(F.col("team_name").asc_nulls_last())
    )


def group_standings(stg_standings: DataFrame) -> DataFrame:
    return stg_standings.select(*STANDINGS_COLUMNS).orderBy(*standings_order())


def standings_order():
    return [F.col(c).asc_nulls_last() for c in ("group_name", "rank", "team_name")]
