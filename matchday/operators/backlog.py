"""Requests that the next poll owes: never made, or without a usable answer since."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The parameters of each feed's requests.
REQUEST = {
    "fixtures": ["league", "season"],
    "standings": ["league", "season"],
    "squads": ["team_id"],
    "players": ["team_id", "season", "page"],
}
PARAMETERS = {"league": "int", "season": "int", "team_id": "int", "page": "int"}
PAGING = "paging struct<total: bigint>"


def with_page_total(calls: DataFrame) -> DataFrame:
    """Adds ``total``, the number of pages that a call's answer names; NULL unless a JSON integer."""
    return calls.withColumn("total", F.from_json("body", PAGING)["paging"]["total"].try_cast("int"))


def _owed_pages(teams: DataFrame, usable: DataFrame) -> DataFrame:
    """Every page of every team and season, as many as the latest usable call of any page names, at least one."""
    named = usable.groupBy("team_id", "season").agg(F.max_by("total", "poll_id").alias("total"))
    pages = F.sequence(F.lit(1), F.greatest(F.col("total"), F.lit(1)))  # greatest skips NULL
    return teams.join(named, ["team_id", "season"], "left").select("team_id", "season", F.explode(pages).alias("page"))


def poll_backlog(tracked: DataFrame, checked_by_feed: dict[str, DataFrame]) -> DataFrame:
    """One row per owed request that has no call, or whose latest call is rejected or empty.

    ``checked_by_feed`` holds the checked calls, those of players with ``total`` from ``with_page_total``. Only calls
    without a usable answer are compared with the latest usable one of their request; all other calls are reduced to one
    small row per request before they are shuffled.
    """
    teams = tracked.withColumnRenamed("league_id", "league")
    parts = []
    for feed, request in REQUEST.items():
        extra = ["total"] if feed == "players" else []
        calls = checked_by_feed[feed].select(
            *request, *extra, "poll_id", "fetched_at", F.col("reason").isNull().alias("valid"),
            F.coalesce(F.size("docs") > 0, F.lit(False)).alias("usable"),
        )
        usable = calls.filter("usable")
        owed = teams.select(*[c for c in request if c != "page"]).distinct()
        if feed == "players":
            owed = _owed_pages(owed, usable)
        last = usable.groupBy(*request).agg(F.max(F.struct("poll_id", "fetched_at")).alias("last"))
        failed = calls.filter("NOT usable").select(*request, "poll_id", "valid").dropDuplicates(["poll_id"])
        since = (
            failed.join(last, request, "left")
            .filter(F.col("last").isNull() | (F.col("poll_id") > F.col("last.poll_id")))
            .groupBy(*request)
            .agg(F.count("*").alias("failed_calls"), F.max_by("valid", "poll_id").alias("valid"))
        )
        reason = F.when(F.col("failed_calls").isNull(), "never_polled").when(F.col("valid"), "empty").otherwise("rejected")
        open_ = owed.join(last, request, "left").join(since, request, "left").filter("last IS NULL OR failed_calls IS NOT NULL")
        parameters = [F.col(c) if c in request else F.lit(None).cast(kind).alias(c) for c, kind in PARAMETERS.items()]
        parts.append(open_.select(
            F.lit(feed).alias("feed"), *parameters, reason.alias("reason"),
            F.coalesce("failed_calls", F.lit(0)).cast("bigint").alias("failed_calls"), F.col("last.fetched_at").alias("last_usable_at"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
