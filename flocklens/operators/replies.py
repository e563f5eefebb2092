"""Parse, validate and deduplicate raw API responses into replies.

The fetcher may land several responses for a call, or one with a malformed body. A response is
*readable* if it has the request context its method requires and a body matching the method's
schema. A call's *reply* is its readable response with the highest ``response_id``. Every job starts
from replies.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens import schemas
from flocklens.functions.bodies import (
    has_field,
    is_well_formed,
    parse_json,
    parse_mixed_array,
)
from flocklens.functions.columns import once
from flocklens.operators.ordering import get_last_per_key

CALL_KEY = ["scan_id", "method", "key_id", "kind", "page_offset"]
CONTEXT_COLUMNS = [*CALL_KEY, "response_id", "run_time", "landed_at"]

# The request context required for a response, by method.
_REQUEST_PREDICATES = {
    "members": "key_id IS NOT NULL",
    "wall": "key_id IS NOT NULL",
    "reactions": "key_id IS NOT NULL AND kind IN ('likes', 'copies')",
    "subscriptions": "true",
    "groups": "true",
    "photos": "key_id IS NOT NULL",
    "dump": "key_id IS NOT NULL",
}
_ARRAY_ENTRY_SCHEMAS = {
    "reactions": schemas.REACTIONS_ENTRY_SCHEMA,
    "subscriptions": schemas.SUBSCRIPTIONS_ENTRY_SCHEMA,
    "groups": schemas.GROUPS_ENTRY_SCHEMA,
}


def _parse_payload(method: str) -> Column:
    """Parse the body into a struct with an ``items`` array, or null on a schema mismatch."""
    if method in _ARRAY_ENTRY_SCHEMAS:
        entry_schema = _ARRAY_ENTRY_SCHEMAS[method]
        items = parse_mixed_array("body", entry_schema)
        if method != "subscriptions":
            # Non-object entries are rare for these methods, so try the single-pass parse first.
            items = F.coalesce(parse_json("body", f"array<{entry_schema}>"), items)
        return once(
            items, lambda col: F.when(col.isNotNull(), F.struct(col.alias("items")))
        )

    if method == "members":
        renamed_schema = schemas.MEMBERS_BODY_SCHEMA.replace("users", "items")
        payload = parse_json("body", schemas.MEMBERS_BODY_SCHEMA).cast(renamed_schema)
    elif method == "dump":
        payload = parse_json("body", schemas.DUMP_BODY_SCHEMA)["response"]
    else:
        payload = parse_json(
            "body",
            (
                schemas.WALL_BODY_SCHEMA
                if method == "wall"
                else schemas.PHOTOS_BODY_SCHEMA
            ),
        )
    return once(
        payload,
        lambda col: F.when(col["count"].isNotNull() & col["items"].isNotNull(), col),
    )


def _is_valid_request(method: str) -> Column:
    if method not in _REQUEST_PREDICATES:
        raise ValueError(
            f"unknown method {method!r}; expected one of {sorted(_REQUEST_PREDICATES)}"
        )
    return F.expr(f"method = '{method}' AND {_REQUEST_PREDICATES[method]}")


def parse_replies(responses: DataFrame, method: str) -> DataFrame:
    """Return the latest readable response, parsed, for each call of ``method``.

    Each row has the request context, the body's array as ``items`` and, where the body provides
    them, ``count`` and ``last_offset``. Bodies are parsed first so that only the required fields
    are shuffled. The shuffle distributes a large group or wall by page.
    """
    # A generator blocks predicate pushdown, which would otherwise repeat the parse.
    fields = F.inline(F.array(_parse_payload(method)))
    parsed = responses.filter(_is_valid_request(method)).select(
        *CONTEXT_COLUMNS, fields
    )
    return get_last_per_key(
        parsed.filter("items IS NOT NULL"), CALL_KEY, ["response_id"]
    )


def is_readable() -> Column:
    """Return a boolean column indicating whether a response of any method is readable."""
    readable = F.lit(False)
    for method in _REQUEST_PREDICATES:
        readable = F.when(
            _is_valid_request(method), _parse_payload(method).isNotNull()
        ).otherwise(readable)
    return readable


def classify_body_error() -> Column:
    """Return 'no_body', 'malformed' or 'api_error' for a ``body`` no method can use, else null."""
    return (
        F.when(F.col("body").isNull(), "no_body")
        .when(~is_well_formed("body"), "malformed")
        .when(has_field("body", "error"), "api_error")
    )


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add the row-level validation columns ``is_readable``, ``body_chars`` and ``fault``.

    ``fault`` comes from ``classify_body_error``, or is 'wrong_shape' for other unreadable responses.
    """
    error_type = F.coalesce(
        classify_body_error(), F.when(~F.col("is_readable"), "wrong_shape")
    )
    body_chars = F.length("body").cast("bigint")
    validated = responses.withColumn("is_readable", is_readable())
    return validated.withColumns({"fault": error_type, "body_chars": body_chars})


def compute_response_statuses(
    validated: DataFrame, known_replies: DataFrame
) -> DataFrame:
    """Deduplicate responses and add ``deliveries`` and ``status``, without shuffling bodies.

    The status is the response's ``fault`` if set, otherwise 'superseded' or 'reply'. A response can
    also be superseded by one of the ``known_replies`` from earlier runs.
    """
    response_key = ["response_id", *CALL_KEY, "landed_at"]
    latest_readable_id = F.max(F.expr("if(is_readable, response_id, NULL)")).over(
        Window.partitionBy(*CALL_KEY)
    )
    reply_status = F.when(
        F.col("response_id") < latest_readable_id, "superseded"
    ).otherwise("reply")
    previous_replies = known_replies.selectExpr(*response_key, "true AS is_readable")
    return (
        validated.groupBy(*response_key, "body_chars", "fault", "is_readable")
        .agg(F.count("*").alias("deliveries"))
        .unionByName(previous_replies, allowMissingColumns=True)
        .select(
            *response_key,
            "deliveries",
            "body_chars",
            F.coalesce("fault", reply_status).alias("status"),
        )
        .filter("deliveries IS NOT NULL")
    )
