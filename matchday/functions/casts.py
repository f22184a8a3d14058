"""Strict text-to-number conversions of the staging tables.

An integer text is an optional sign and digits, with surrounding white space; a
rating is a decimal number rounded half away from zero to two places whose
magnitude stays below 100. NULL stays NULL. Any other text fails the job
instead of turning into NULL, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RATING_TYPE = "decimal(4,2)"


def converts(text: Column, to: str) -> Column:
    """True when ``text`` is NULL or converts to ``to`` under the staging rules."""
    return text.isNull() | text.try_cast(to).isNotNull()


def strict_cast(text: Column, to: str, what: str) -> Column:
    """Convert ``text`` to ``to``; a non-NULL text that does not convert raises an error."""
    value = text.try_cast(to)
    return F.when(text.isNull() | value.isNotNull(), value).otherwise(
        F.raise_error(F.concat(F.lit(f"cannot convert {what} to {to}: '"), text, F.lit("'")))
    ).cast(to)


def strict_int(text: Column, what: str) -> Column:
    return strict_cast(text, "int", what)


def strict_rating(text: Column, what: str = "rating") -> Column:
    return strict_cast(text, RATING_TYPE, what)
