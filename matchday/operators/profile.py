"""Which fields the feeds really send, found by walking every body without a list of known fields."""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {str: "string", bool: "boolean", type(None): "null", int: "integer", float: "decimal", list: "array", tuple: "object"}
COLUMNS = "poll_id bigint, fetched_at timestamp_ntz, path string, type string, occurrences bigint"


def members(prefix: str, objects: list[tuple]) -> list[tuple[str, list]]:
    """The values of all ``objects``, gathered by key, each with its path."""
    values_of: defaultdict[str, list] = defaultdict(list)
    for key, value in chain.from_iterable(objects):
        values_of[key].append(value)
    return [(prefix + key, values) for key, values in values_of.items()]


def fields_of(body: str) -> Counter[tuple[str, str]]:
    """How often each path and type occurs below the object that ``body`` holds.

    Objects are read as tuples of pairs, so a key that an object repeats counts each time. Numbers are told apart by how
    they are written; integers are not converted, so they may be of any length. All values of one path are counted
    together, as a body repeats the same few fields in hundreds of documents.
    """
    found: Counter[tuple[str, str]] = Counter()
    todo = members("", [json.loads(body, object_pairs_hook=tuple, parse_int=len)])
    while todo:
        path, values = todo.pop()
        kinds = Counter(map(type, values))
        for kind, times in kinds.items():
            found[path, TYPES[kind]] += times
        if list in kinds:
            todo.append((f"{path}[]", [x for value in values if type(value) is list for x in value]))
        if tuple in kinds:
            todo += members(f"{path}.", [value for value in values if type(value) is tuple])
    return found


def feed_profile(calls: DataFrame, feed: str) -> DataFrame:
    """One row per path and type in the bodies of a feed: occurrences, calls, and when it was first and last seen.

    ``calls`` has ``poll_id``, ``fetched_at`` and ``body``, each one JSON object. The depth of a body is not known in
    advance, which column expressions cannot follow, so tasks walk the bodies and pass on one small row per call and
    field. Repeated deliveries are dropped on those rows.
    """
    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                found = fields_of(batch.column("body")[row].as_py())
                at = pa.array([row] * len(found), pa.int64())
                paths = [path.encode("utf-8", "replace").decode() for path, _ in found]  # keys may hold half a character
                types = [kind for _, kind in found]
                columns = [batch.column("poll_id").take(at), batch.column("fetched_at").take(at), pa.array(paths, pa.string()), pa.array(types, pa.string()), pa.array(found.values(), pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["poll_id", "fetched_at", "path", "type", "occurrences"])

    fields = calls.select("poll_id", "fetched_at", "body").mapInArrow(walk, COLUMNS).dropDuplicates(["poll_id", "path", "type"])
    return fields.groupBy(F.lit(feed).alias("feed"), "path", "type").agg(
        F.sum("occurrences").alias("occurrences"), F.count("*").alias("calls"),
        F.min("fetched_at").alias("first_seen_at"), F.max("fetched_at").alias("last_seen_at"),
    )
