"""Display labels of the dashboard views."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between nationality and team: space, middle dot (U+00B7), space.
ORIGIN_SEPARATOR = " · "


def _or_empty(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(""))


def scoreline(home_goals: Column, away_goals: Column) -> Column:
    """'2 - 1'; a NULL score is written as nothing ('3 - ', ' - ')."""
    return F.concat(_or_empty(home_goals), F.lit(" - "), _or_empty(away_goals))


def origin_label(nationality: Column, team: Column) -> Column:
    """'North · Alder'; a NULL part is written as nothing."""
    return F.concat(_or_empty(nationality), F.lit(ORIGIN_SEPARATOR), _or_empty(team))


def goals_label(total_goals: Column) -> Column:
    """'1 goal', otherwise '<n> goals'."""
    return F.when(total_goals == 1, F.lit("1 goal")).otherwise(
        F.concat(total_goals.cast("string"), F.lit(" goals"))
    )
