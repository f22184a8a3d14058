"""Call validation: which landed calls can be loaded, and why the others cannot.

A call is valid when its body is a JSON object with a ``response`` key whose
value is an array or null (null means no documents). Fixtures and players calls
are also rejected when an element lacks an integer ``fixture.id`` or
``player.id`` within the range of 32 bits, in which the stores keep ids. Reasons, first that applies: ``null_body``, ``bad_json``,
``no_response``, ``missing_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday import schemas
from matchday.functions.json import envelope, with_ids
from matchday.functions.plan import compute_once

# Entity key each feed's documents must carry: (schema, struct field).
ENTITY_KEYS = {
    "fixtures": (schemas.FIXTURE_KEY, "fixture"),
    "players": (schemas.PLAYER_KEY, "player"),
}

REJECTED_COLUMNS = ["feed", "poll_id", "fetched_at", "reason"]


def check_calls(calls: DataFrame, feed: str) -> DataFrame:
    """Every landing row with ``reason`` (NULL when valid) and its documents.

    Columns: the landing columns except ``body``, then ``feed``, ``reason`` and
    ``docs array<struct<doc: string, id: bigint>>`` (NULL when the call is
    rejected or its response is null; ``id`` is NULL for feeds without an
    entity key). The body is parsed once, also when later steps filter on the
    result; the slower key listing runs only for bodies whose response did not
    parse as an array.
    """
    params = [c for c in calls.columns if c != "body"]
    body = F.col("body")
    parsed = calls.select(*params, body, envelope(body).alias("env"))

    response = F.col("env.response")
    keys = F.json_object_keys(body)
    quoted = body.rlike(r'^\s*\{\s*["}]')  # key listing also accepts keys in single quotes
    structural = (
        F.when(body.isNull(), F.lit("null_body"))
        # as the only element of an array, a body with text after its object does not parse
        .when(F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))), F.lit(0)) != 1, F.lit("bad_json"))
        .when(response.isNotNull(), F.lit(None).cast("string"))
        .when(keys.isNull() | ~quoted, F.lit("bad_json"))
        .when(~F.array_contains(keys, "response"), F.lit("no_response"))
        .when(F.col("env._corrupt_record").isNotNull(), F.lit("no_response"))
    )
    if feed in ENTITY_KEYS:
        key_schema, field = ENTITY_KEYS[feed]
        docs = with_ids(response, key_schema, field)
    else:
        docs = F.transform(response, lambda e: F.struct(e.alias("doc"), F.lit(None).cast("bigint").alias("id")))
    staged = parsed.select(*params, structural.alias("_structural"), docs.alias("docs"))

    reason = F.col("_structural")
    if feed in ENTITY_KEYS:
        missing = F.exists(F.col("docs"), lambda d: d["id"].try_cast("int").isNull())
        reason = F.coalesce(reason, F.when(missing, F.lit("missing_id")))
    checked = staged.select(
        *params,
        F.lit(feed).alias("feed"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("docs")).alias("docs"),
    )
    return compute_once(checked)


def rejected_calls(checked: DataFrame) -> DataFrame:
    """One row per rejected call: feed, poll_id, fetched_at, reason.

    Only the few rejected rows are deduplicated, so repeated deliveries of a
    call never cost a shuffle of bodies.
    """
    return (
        checked.filter(F.col("reason").isNotNull())
        .select(*REJECTED_COLUMNS)
        .dropDuplicates(["feed", "poll_id"])
    )


def valid_calls(checked: DataFrame) -> DataFrame:
    return checked.filter(F.col("reason").isNull())


def call_stats(checked: DataFrame, feed: str) -> DataFrame:
    """One small row per landing row: validity, emptiness and number of documents.

    ``documents`` counts response elements of valid calls; for squads only
    ``response[0]`` counts, so a squads call gives 0 or 1.
    """
    size = F.coalesce(F.size("docs"), F.lit(0))
    feed_docs = F.least(size, F.lit(1)) if feed == "squads" else size
    valid = F.col("reason").isNull()
    extra = [c for c in ("league", "season", "team_id") if c in checked.columns]
    return checked.select(
        *extra,
        "feed",
        "poll_id",
        "fetched_at",
        valid.alias("valid"),
        (valid & (size > 0)).alias("nonempty"),
        F.when(valid, feed_docs).otherwise(F.lit(0)).cast("bigint").alias("documents"),
    )
