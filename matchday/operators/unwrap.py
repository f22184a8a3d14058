"""Unwrapping valid calls into documents, with their position in the response."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNWRAPPED_COLUMNS = ["feed", "poll_id", "seq", "fetched_at", "doc"]


def documents(checked: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """One row per element of the response of every valid call.

    Columns: the landing parameters, ``feed``, ``seq`` (0-based position), ``doc``
    (the element as JSON text) and ``id`` (its entity id, if the feed has one).
    An element repeated within a call gives one row per position; an empty or
    null response gives no rows. With ``keep_rejected``, ``reason`` is kept too and
    a rejected call gives one row, with a NULL ``doc`` and ``id``.
    """
    params = [c for c in checked.columns if c != "docs" and (keep_rejected or c != "reason")]
    docs = F.col("docs")
    if keep_rejected:
        docs = F.when(F.col("reason").isNull(), docs).otherwise(F.array(F.lit(None)))
    else:
        checked = checked.filter(F.col("reason").isNull())
    return (
        checked.select(*params, F.posexplode(docs).alias("seq", "_d"))
        .select(*params, "seq", F.col("_d.doc").alias("doc"), F.col("_d.id").alias("id"))
    )


def first_documents(checked: DataFrame) -> DataFrame:
    """``response[0]`` of every valid call whose response has one (squads)."""
    params = [c for c in checked.columns if c not in ("reason", "docs")]
    first = F.get(F.col("docs"), 0)
    return (
        checked.filter(F.col("reason").isNull())
        .select(*params, first["doc"].alias("doc"))
        .filter(F.col("doc").isNotNull())
    )


def response_unwrap(checked_by_feed: dict[str, DataFrame]) -> DataFrame:
    """Documents of the fixtures, standings and players feeds, repeated calls once.

    Key: (feed, poll_id, seq). Repeated deliveries of a call give equal rows, so
    deduplicating on the key keeps exactly one.
    """
    parts = []
    for feed in ("fixtures", "standings", "players"):
        docs = documents(checked_by_feed[feed]).select(*UNWRAPPED_COLUMNS)
        parts.append(docs.dropDuplicates(["poll_id", "seq"]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
