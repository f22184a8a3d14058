"""JSON helpers built on Spark's own parser (``from_json``), never a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchday import schemas


def envelope(body: Column) -> Column:
    """Parse a call body into ``response`` (elements kept as JSON text) and ``_corrupt_record``.

    Elements keep their JSON text, so a document can be stored as received and
    parsed later with the schema of its feed.
    """
    return F.from_json(body, schemas.ENVELOPE, schemas.ENVELOPE_OPTIONS)


def entity_id(doc: Column, key_schema: str, field: str) -> Column:
    """Integer id of a document (``fixture.id`` or ``player.id``); NULL unless a JSON integer."""
    return F.from_json(doc, key_schema)[field]["id"]


def with_ids(response: Column, key_schema: str, field: str) -> Column:
    """Pair every element of ``response`` with its id, parsing each element once."""
    return F.transform(
        response,
        lambda e: F.struct(e.alias("doc"), entity_id(e, key_schema, field).alias("id")),
    )
