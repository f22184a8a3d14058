"""Matches with the ids of their teams and competition: brackets, and tables computed from results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchday import schemas
from matchday.config import FINISHED_STATUSES
from matchday.functions.casts import strict_int
from matchday.functions.plan import compute_once
from matchday.operators.merge import earliest_per_key
from matchday.operators.reports import result_of

# Rounds that count for a table; every other named round of a cup is a knockout round.
GROUP_ROUND = "Group Stage"
TABLE_ROUNDS = (GROUP_ROUND, "Regular Season")


def matches(raw_fixtures: DataFrame) -> DataFrame:
    """One row per stored fixture: competition, round, kick-off, team ids, status and scores.

    Ids, season and kick-off are JSON integers, anything else is NULL; status and scores are those of the
    staging table.
    """
    d = F.col("d")
    parsed = raw_fixtures.select("fixture_id", F.from_json("data", schemas.MATCH_DOC).alias("d"))
    return compute_once(
        parsed.select(
            d["league"]["id"].alias("league_id"),
            d["league"]["season"].alias("season"),
            d["league"]["round"].alias("round"),
            "fixture_id",
            d["fixture"]["timestamp"].alias("kickoff"),
            d["teams"]["home"]["id"].alias("home_team_id"),
            d["teams"]["away"]["id"].alias("away_team_id"),
            d["fixture"]["status"]["short"].alias("status"),
            strict_int(d["goals"]["home"], "home_goals").alias("home_goals"),
            strict_int(d["goals"]["away"], "away_goals").alias("away_goals"),
        )
    )


def finished(matches: DataFrame) -> DataFrame:
    """The matches that the results report lists."""
    return matches.filter(F.col("status").isin(list(FINISHED_STATUSES)))


def sides(finished_matches: DataFrame) -> DataFrame:
    """Two rows per match, one for each side: ``team_id``, ``opponent_id``, ``outcome`` (1, 0 or -1) and ``goals_diff``.

    A match with a NULL score is a draw and adds no goals.
    """
    result = result_of(F.col("home_goals"), F.col("away_goals"))
    outcome = F.when(result == "Home Win", 1).when(result == "Away Win", -1).otherwise(0)
    diff = F.coalesce(F.col("home_goals") - F.col("away_goals"), F.lit(0))
    side = lambda team, other, sign: F.struct(
        F.col(team).alias("team_id"), F.col(other).alias("opponent_id"),
        (outcome * sign).alias("outcome"), (diff * sign).alias("goals_diff"),
    )
    both = F.array(side("home_team_id", "away_team_id", 1), side("away_team_id", "home_team_id", -1))
    return finished_matches.select("league_id", "season", "round", F.inline(both))


def _starts_with_any(text: Column, starts: tuple[str, ...]) -> Column:
    found = text.startswith(starts[0])
    for start in starts[1:]:
        found = found | text.startswith(start)
    return found


def tables_from_matches(matches: DataFrame) -> DataFrame:
    """Matches played, points and goal difference of every team in the table rounds of every competition."""
    rows = sides(finished(matches).filter(_starts_with_any(F.col("round"), TABLE_ROUNDS)))
    known = F.col("league_id").isNotNull() & F.col("season").isNotNull() & F.col("team_id").isNotNull()
    points = F.when(F.col("outcome") > 0, 3).when(F.col("outcome") == 0, 1).otherwise(0)
    return (
        rows.filter(known)
        .groupBy(F.col("league_id").alias("league"), "season", "team_id")
        .agg(F.count("*").alias("played"), F.sum(points).alias("points"), F.sum("goals_diff").alias("goals_diff"))
    )


def standings_entries_by_team(raw_standings: DataFrame) -> DataFrame:
    """What the standings feed says of each team id of a competition: the first entry in document order."""
    groups = raw_standings.select(
        "league", "season", "seq",
        F.posexplode(F.from_json("data", schemas.STANDINGS_DOC)["league"]["standings"]).alias("group_at", "g"),
    )
    entries = groups.select("league", "season", "seq", "group_at", F.posexplode("g").alias("entry_at", "e"))
    rows = entries.select(
        "league", "season", F.col("e.team.id").alias("team_id"), "seq", "group_at", "entry_at",
        F.col("e.all.played").alias("feed_played"), F.col("e.points").alias("feed_points"), F.col("e.goalsDiff").alias("feed_goals_diff"),
    ).filter(F.col("team_id").isNotNull())
    return earliest_per_key(rows, ["league", "season", "team_id"], ["seq", "group_at", "entry_at"]).drop("seq", "group_at", "entry_at")


def standings_from_matches(matches: DataFrame, raw_standings: DataFrame) -> DataFrame:
    """The table of every competition by its results beside the one of the feed, and whether they agree.

    A team that only one side has is listed too: without matches it has zeros, without an entry in the feed NULLs.
    """
    key = ["league", "season", "team_id"]
    own = ["played", "points", "goals_diff"]
    joined = tables_from_matches(matches).join(standings_entries_by_team(raw_standings), key, "full_outer").na.fill(0, own)
    agrees = F.lit(True)
    for column in own:
        agrees = agrees & (F.col(column) == F.col(f"feed_{column}"))
    return joined.select(*key, *own, *[f"feed_{c}" for c in own], F.coalesce(agrees, F.lit(False)).alias("agrees"))


def knockout_bracket(matches: DataFrame, competitions: DataFrame) -> DataFrame:
    """Every knockout match of every cup, with the next match of either side in the same cup and season.

    All statuses count, so shoot-outs, extra time and matches still to come are listed. Matches follow each other by
    kick-off, then fixture id. A match without kick-off has no next match and is nobody's next match, and neither is
    there one for a side without a team id.
    """
    cups = competitions.filter(F.col("kind") == "Cup").select(F.col("league_id").cast("int").alias("league_id"))
    bracket = matches.filter(~F.col("round").startswith(GROUP_ROUND)).join(cups, "league_id", "left_semi")
    of_team = Window.partitionBy("league_id", "season", "team_id").orderBy("kickoff", "fixture_id")
    following = (
        bracket.filter(F.col("kickoff").isNotNull())
        .select("league_id", "season", "kickoff", "fixture_id",
                F.explode(F.array_distinct(F.array("home_team_id", "away_team_id"))).alias("team_id"))
        .filter(F.col("team_id").isNotNull())
        .select("fixture_id", F.struct("team_id", F.lead("fixture_id").over(of_team).alias("next_id")).alias("side"))
        .groupBy("fixture_id")
        .agg(F.map_from_entries(F.collect_list("side")).alias("next"))  # two sides at most
    )
    return bracket.join(following, "fixture_id", "left").select(
        "league_id", "season", "round", "fixture_id", "kickoff", "home_team_id", "away_team_id", "status", "home_goals", "away_goals",
        F.try_element_at("next", F.col("home_team_id")).alias("home_next_id"),
        F.try_element_at("next", F.col("away_team_id")).alias("away_next_id"),
    )
