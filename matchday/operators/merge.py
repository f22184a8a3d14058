"""Load modes of the raw stores: upsert, snapshot replacement, append, insert-if-absent.

Each mode is a pure function of the stored rows and the new rows, so a job can
apply it in one batch, per micro-batch, or again after a failure. Order always
comes from ``(poll_id, seq)``, never from arrival, so a call that lands late
cannot overwrite newer data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("poll_id", "seq")


def _pick(rows: DataFrame, key: Sequence[str], order: Sequence[str], latest: bool) -> DataFrame:
    pick = F.max_by if latest else F.min_by
    picked = rows.groupBy(*key).agg(pick(F.struct(*rows.columns), F.struct(*order)).alias("_row"))
    return picked.select("_row.*")


def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """One row per key: the one with the greatest ``order``.

    An aggregate rather than a window, so each task first keeps the latest row
    of every key it holds and only those cross the shuffle; a key polled
    millions of times costs one row per task.
    """
    return _pick(rows, key, order, latest=True)


def earliest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    return _pick(rows, key, order, latest=False)


def upsert(stored: DataFrame, new: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Insert or replace whole rows by key; the greatest ``order`` wins and keys never disappear."""
    return latest_per_key(stored.unionByName(new), key, order)


def snapshot_replace(stored: DataFrame, new: DataFrame, group: Sequence[str] = ()) -> DataFrame:
    """Per ``group``, keep only the rows of the call with the greatest ``poll_id``.

    ``new`` holds documents of non-empty calls only, so an empty call changes
    nothing. With no group the whole table is one snapshot.
    """
    rows = stored.unionByName(new)
    latest = rows.groupBy(*group).agg(F.max("poll_id").alias("poll_id"))
    kept = rows.join(latest, [*group, "poll_id"], "left_semi")
    return kept.dropDuplicates([*group, "poll_id", "seq"])


def unseen(stored: DataFrame, new: DataFrame, key: Sequence[str] = ORDER) -> DataFrame:
    """Rows of ``new`` whose key is not stored yet, each key once."""
    return new.dropDuplicates(list(key)).join(stored.select(*key), list(key), "left_anti")


def append_new(stored: DataFrame, new: DataFrame, key: Sequence[str] = ORDER) -> DataFrame:
    """Append the rows of ``new`` whose key is not stored yet; exactly once per key."""
    return stored.unionByName(unseen(stored, new, key))


def insert_absent(stored: DataFrame, new: DataFrame, key: Sequence[str], order: Sequence[str] = ORDER) -> DataFrame:
    """Insert a row only when its key is not stored yet; the first write wins."""
    first = earliest_per_key(new, key, order)
    fresh = first.join(stored.select(*key), list(key), "left_anti")
    return stored.unionByName(fresh)
