"""What the dashboard serves: timelines, the leaderboard, group tables and labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchday.config import KNOCKOUT_CUTOFF, LEADERBOARD_SIZE
from matchday.functions.labels import goals_label, origin_label, scoreline
from matchday.operators.reports import STANDINGS_COLUMNS, knockout_filter, scorer_order


def timeline_order():
    """Match date text by code point (offsets not converted), NULL dates last, then fixture id."""
    return [F.col("match_date").asc_nulls_last(), F.col("fixture_id").asc_nulls_last()]


def timeline(results: DataFrame) -> DataFrame:
    return results.orderBy(*timeline_order())


def scorer_top_k(scorers: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """First ``k`` rows of the leaderboard; planned as a per-task top-k, never a full sort."""
    return scorers.orderBy(*scorer_order()).limit(k)


def scorer_places(top_k: DataFrame) -> DataFrame:
    """Number the (at most k) leaderboard rows 1, 2, ... and flag the podium."""
    place = F.row_number().over(Window.orderBy(*scorer_order()))
    return (
        top_k.withColumn("place", place.cast("int"))
        .select("place", "name", "nationality", "team", "total_goals", (F.col("place") <= 3).alias("is_podium"))
        .orderBy("place")
    )


def group_top_two(standings: DataFrame) -> DataFrame:
    """Number teams within each group by position and flag the first two; every row kept."""
    rest = [c for c in STANDINGS_COLUMNS if c not in ("group_name", "rank", "team_name")]
    order = [F.col(c).asc_nulls_last() for c in ("rank", "team_name", *rest)]
    place = F.row_number().over(Window.partitionBy("group_name").orderBy(*order))
    return standings.withColumn("place", place.cast("int")).withColumn("is_top_two", F.col("place") <= 2)


def group_tables(top_two: DataFrame) -> DataFrame:
    """One record per group, its teams in place order."""
    team = F.struct("place", "rank", "team_name", "played", "wins", "draws", "losses", "points")
    return (
        top_two.groupBy("group_name")
        .agg(F.array_sort(F.collect_list(team)).alias("teams"))
        .orderBy(F.col("group_name").asc_nulls_last())
    )


def match_scorelines(results: DataFrame) -> DataFrame:
    return results.select(
        "*",
        scoreline(F.col("home_goals"), F.col("away_goals")).alias("scoreline"),
        (F.col("result") == "Home Win").alias("home_won"),
        (F.col("result") == "Away Win").alias("away_won"),
    )


def scorer_labels(scorers: DataFrame) -> DataFrame:
    return scorers.select(
        "*",
        origin_label(F.col("nationality"), F.col("team")).alias("origin_label"),
        goals_label(F.col("total_goals")).alias("goals_label"),
    )


def scorer_board(scorers: DataFrame, k: int = LEADERBOARD_SIZE) -> DataFrame:
    """Top ``k`` scorers with place, podium flag and labels, ordered by place."""
    return scorer_labels(scorer_places(scorer_top_k(scorers, k))).orderBy("place")


def matches_board(results: DataFrame) -> DataFrame:
    return timeline(match_scorelines(results))


def knockout_board(results: DataFrame, cutoff=KNOCKOUT_CUTOFF) -> DataFrame:
    return matches_board(results.filter(knockout_filter(F.col("fixture_id"), cutoff)))


def team_form(results: DataFrame, last: int = 5) -> DataFrame:
    """Recent form per (league, season, team): the last ``last`` finished matches, newest first.

    ``results`` are match results labelled with league and season. Each match
    gives one row per side, scored 'W', 'D' or 'L' from that side's view (a
    NULL score is a draw, as in the results). Matches are ordered like the
    timeline, newest first: match date text descending with NULL dates
    oldest, then fixture id descending. ``form`` reads newest to oldest.
    Only ``last`` rows per team are kept before grouping (a per-task limit),
    so a team's whole history is never collected.
    """
    home = results.select(
        "league", "season", F.col("home_team").alias("team"), "match_date", "fixture_id",
        F.when(F.col("result") == "Home Win", "W").when(F.col("result") == "Away Win", "L").otherwise("D").alias("outcome"),
    )
    away = results.select(
        "league", "season", F.col("away_team").alias("team"), "match_date", "fixture_id",
        F.when(F.col("result") == "Away Win", "W").when(F.col("result") == "Home Win", "L").otherwise("D").alias("outcome"),
    )
    sides = home.unionByName(away)
    newest = Window.partitionBy("league", "season", "team").orderBy(
        F.col("match_date").desc_nulls_last(), F.col("fixture_id").desc_nulls_last()
    )
    recent = sides.withColumn("n", F.row_number().over(newest)).filter(F.col("n") <= last)
    grouped = recent.groupBy("league", "season", "team").agg(
        F.array_sort(F.collect_list(F.struct("n", "outcome"))).alias("_recent"),
        F.count_if(F.col("outcome") == "W").alias("wins"),
        F.count_if(F.col("outcome") == "D").alias("draws"),
        F.count_if(F.col("outcome") == "L").alias("losses"),
    )
    return grouped.select(
        "league", "season", "team",
        F.array_join(F.transform("_recent", lambda r: r["outcome"]), "").alias("form"),
        "wins", "draws", "losses",
    ).orderBy(
        F.col("league").asc_nulls_last(), F.col("season").asc_nulls_last(), F.col("team").asc_nulls_last()
    )
