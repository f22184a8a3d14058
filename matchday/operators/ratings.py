"""Team ratings: one sparse linear system over all teams, solved by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matchday.operators.matches import finished, sides
from matchday.session import run_dir

#: No rating is further than this from the exact one.
TOLERANCE = 5e-8


def team_ratings(matches: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Played, won and lost matches of every team, and a rating that counts the strength of its opponents.

    For every team, ``(2 + played) * rating = 1 + (wins - losses) / 2 + the sum of its opponents' ratings``, one opponent
    per match. Conjugate gradients solve all equations together; a step joins the teams with the pairs that have met,
    so it costs as many rows as there are such pairs, whatever the number of matches. Each equation outweighs its
    opponents by 2, so no rating is off by more than half the largest remainder, which is what ends the search.
    Every step is a table in the shared folder, so that a lost executor costs one step.
    """
    spark = matches.sparkSession
    folder = run_dir(spark, "team_ratings")
    met = sides(finished(matches)).filter("team_id != opponent_id").groupBy("team_id", "opponent_id").agg(
        F.count("*").alias("times"), F.count_if(F.col("outcome") > 0).alias("won"), F.count_if(F.col("outcome") < 0).alias("lost")
    )
    met.write.parquet(f"{folder}/met")
    met = spark.read.parquet(f"{folder}/met")
    teams = met.groupBy("team_id").agg(F.sum("times").alias("played"), F.sum("won").alias("wins"), F.sum("lost").alias("losses"))

    # all start at the mean of 0.5; ``left`` is the remainder of each equation, ``step`` the direction of the next change
    weight = F.col("played") + 2
    state = teams.withColumn("rating", F.lit(0.5)).withColumn("left", (F.col("wins") - F.col("losses")) / 2).withColumn("step", F.col("left") / weight)
    number = 0
    while True:
        opponents = state.select(F.col("team_id").alias("opponent_id"), F.col("step").alias("their_step"))
        pull = met.join(opponents, "opponent_id").groupBy("team_id").agg(F.sum(F.col("times") * F.col("their_step")).alias("pull"))
        moved = state.join(pull, "team_id").withColumn("change", weight * F.col("step") - F.col("pull")).drop("pull")
        seen = Observation()
        moved.observe(
            seen, F.max(F.abs("left")).alias("largest"), F.sum(F.col("left") * F.col("left") / weight).alias("size"),
            F.sum(F.col("step") * F.col("change")).alias("slope"), F.sum(F.col("left") * F.col("change") / weight).alias("cross"),
            F.sum(F.col("change") * F.col("change") / weight).alias("change"),
        ).write.parquet(f"{folder}/{number}")
        state = spark.read.parquet(f"{folder}/{number}")
        now = seen.get
        if (now["largest"] or 0) / 2 <= tolerance:
            return state.select("team_id", "played", "wins", "losses", "rating")
        length = now["size"] / now["slope"]
        size = now["size"] - 2 * length * now["cross"] + length * length * now["change"]
        state = state.withColumn("rating", F.col("rating") + length * F.col("step")).withColumn("left", F.col("left") - length * F.col("change"))
        state = state.withColumn("step", F.col("left") / weight + size / now["size"] * F.col("step")).drop("change")
        number += 1
