"""Teams and players by id: one agreed name per team, full player statistics, and squads with contributions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.casts import strict_rating
from matchday.functions.plan import compute_once
from matchday.operators.flatten import standing_entries
from matchday.operators.merge import earliest_per_key

STATISTICS_COLUMNS = ["appearances", "minutes", "goals", "assists"]


def team_mentions(fixtures: DataFrame, standings: DataFrame, squads: DataFrame, players: DataFrame) -> DataFrame:
    """Every team object with an id in the stored documents: ``feed``, ``team_id``, ``team_name``."""
    parse = lambda rows, schema: rows.select(F.from_json("data", schema).alias("d"))
    found = {
        "fixtures": parse(fixtures, schemas.FIXTURE_TEAMS).select(F.explode(F.array("d.teams.home", "d.teams.away")).alias("t")),
        "standings": standing_entries(standings).select(F.col("e.team").alias("t")),
        "squads": parse(squads, schemas.SQUAD_TEAM).select(F.col("d.team").alias("t")),
        "players": parse(players, schemas.PLAYER_TEAMS).select(F.explode("d.statistics").alias("s")).select(F.col("s.team").alias("t")),
    }
    out = None
    for feed, teams in found.items():
        rows = teams.select(F.lit(feed).alias("feed"), F.col("t.id").alias("team_id"), F.col("t.name").alias("team_name"))
        out = rows if out is None else out.unionByName(rows)
    return out.filter(F.col("team_id").isNotNull())


def team_directory(mentions: DataFrame) -> DataFrame:
    """One name per team id: the one mentioned most often over all feeds, on a tie the smallest by code point.

    Names are compared exactly. A team that is never named has a NULL name. Mentions are first counted per spelling, so
    a team in a large share of all documents costs one row per task and spelling.
    """
    feeds = ("fixtures", "standings", "squads", "players")
    spelled = mentions.groupBy("team_id", "team_name").agg(
        F.count("*").alias("times"), *[F.bool_or(F.col("feed") == f).alias(f"in_{f}") for f in feeds]
    )
    best = F.min(F.when(F.col("team_name").isNotNull(), F.struct(-F.col("times"), "team_name")))
    return spelled.groupBy("team_id").agg(
        best["team_name"].alias("team_name"), F.count("team_name").alias("spellings"), *[F.bool_or(f"in_{f}").alias(f"in_{f}") for f in feeds]
    )


def player_season_stats(current_players: DataFrame) -> DataFrame:
    """One row per statistics entry of every current player document, friendlies included.

    Entries are parsed one by one, so an entry that is no object costs only itself.
    """
    d, s = F.col("d"), F.col("s")
    entries = compute_once(
        current_players.select("team_id", "player_id", F.from_json("data", schemas.PLAYER_STATISTICS).alias("d"))
        .select("team_id", "player_id", d["player"]["name"].alias("name"), F.explode(d["statistics"]).alias("entry"))
        .filter(F.ltrim("entry").startswith("{"))
        .select("team_id", "player_id", "name", F.from_json("entry", schemas.STATISTICS_ENTRY).alias("s"))
    )
    return entries.select(
        "team_id", "player_id", "name",
        s["league"]["id"].alias("league_id"),
        s["league"]["name"].alias("league_name"),
        s["league"]["season"].alias("season"),
        s["games"]["position"].alias("position"),
        s["games"]["appearences"].alias("appearances"),
        s["games"]["minutes"].alias("minutes"),
        strict_rating(s["games"]["rating"]).alias("rating"),
        s["goals"]["total"].alias("goals"),
        s["goals"]["assists"].alias("assists"),
        s["cards"]["yellow"].alias("yellow_cards"),
        s["cards"]["red"].alias("red_cards"),
    )


def squad_members(raw_squads: DataFrame) -> DataFrame:
    """The listed players with an id under the requested team; of repeated entries the first counts."""
    players = F.from_json(F.from_json("data", schemas.SQUAD_DOC)["players"], schemas.SQUAD_PLAYERS)
    rows = raw_squads.select("team_id", F.posexplode(players).alias("at", "p")).select(
        "team_id", F.col("p.id").alias("player_id"), "at",
        F.col("p.name").alias("squad_name"), F.col("p.number").alias("number"), F.col("p.position").alias("position"),
    )
    return earliest_per_key(rows.filter(F.col("player_id").isNotNull()), ["team_id", "player_id"], ["at"]).drop("at")


def team_sheets(raw_squads: DataFrame, current_players: DataFrame) -> DataFrame:
    """Each team's players, from its squad or its player documents, with what they contributed over all competitions.

    Players are matched by id. A sum without any value is NULL.
    """
    key = ["team_id", "player_id"]
    sums = player_season_stats(current_players).groupBy(*key).agg(*[F.sum(c).alias(c) for c in STATISTICS_COLUMNS])
    named = current_players.select(*key, F.from_json("data", "player struct<name: string>")["player"]["name"].alias("feed_name"), F.lit(True).alias("in_players"))
    squad = squad_members(raw_squads).withColumn("in_squad", F.lit(True))
    sheet = squad.join(named, key, "full_outer").join(sums, key, "left")
    return sheet.select(
        *key, F.coalesce("squad_name", "feed_name").alias("player_name"), "number", "position",
        F.coalesce("in_squad", F.lit(False)).alias("in_squad"), F.coalesce("in_players", F.lit(False)).alias("in_players"), *STATISTICS_COLUMNS,
    )
