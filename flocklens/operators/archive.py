"""Build the archive of users' raw wall responses and extract posts from it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.functions.bodies import parse_json
from flocklens.functions.ids import parse_id
from flocklens.operators.flatten import post_columns
from flocklens.operators.ordering import get_last_per_key, with_row_number
from flocklens.operators.replies import classify_body_error
from flocklens.operators.skew import skew_join
from flocklens.schemas import DUMP_BODY_SCHEMA, get_column_names

SHARD_SIZE = 1000


def invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the lines of an ID list that do not contain a valid ID."""
    return lines.filter(parse_id("line_text").isNull())


def assign_shards(lines: DataFrame, shard_size: int = SHARD_SIZE) -> DataFrame:
    """Return the ``user_id``, ``list_position`` and ``shard`` of each valid line in an ID list.

    Positions are 1-based, so shard 0 holds one fewer row than a full shard.
    """
    valid_lines = lines.select(
        "line_no", parse_id("line_text").alias("user_id")
    ).dropna()
    numbered = with_row_number(valid_lines, ["line_no"], "list_position")
    return numbered.withColumn("shard", F.expr(f"list_position div {shard_size:d}"))


def with_latest_wall_responses(users: DataFrame, responses: DataFrame) -> DataFrame:
    """Add each user's latest raw wall dump that has a body, or nulls if there is none."""
    dumps = responses.filter(
        "method = 'dump' AND key_id IS NOT NULL AND body IS NOT NULL"
    )
    latest_dumps = get_last_per_key(dumps, ["key_id"], ["scan_id", "response_id"])
    user_responses = latest_dumps.selectExpr("key_id AS user_id", "response_id", "body")
    joined = skew_join(users, user_responses, "user_id", "left", salts=1)
    return joined.select(*users.columns, "response_id", "body")


def _explode_archived_items() -> Column:
    # Wrapping the parse in explode() stops downstream expressions from re-parsing the JSON.
    return F.explode(
        F.array(parse_json("body", DUMP_BODY_SCHEMA)["response"]["items"])
    ).alias("items")


def summarise_archive(lines: DataFrame) -> DataFrame:
    """Deduplicate lines per shard, adding a ``copies`` count and per-line post and like totals."""
    like_sum = (
        "aggregate(items, 0L, (total, item) -> total + coalesce(item.likes.count, 0))"
    )
    line_counts = lines.groupBy("shard", "body").agg(F.count("*").alias("copies"))
    return line_counts.select("*", _explode_archived_items()).selectExpr(
        *line_counts.columns,
        "items IS NULL AS is_quarantined",
        "coalesce(bigint(array_size(items)), 0) AS post_count",
        f"coalesce({like_sum}, 0) AS like_sum",
    )


def parse_archive(lines: DataFrame) -> DataFrame:
    """Parse each line's ``items``; on failure, keep the raw ``body`` and add an error ``status``."""
    is_invalid = F.col("items").isNull()
    return lines.select("body", _explode_archived_items()).select(
        "items",
        F.when(is_invalid, F.col("body")).alias("body"),
        F.when(
            is_invalid, F.coalesce(classify_body_error(), F.lit("wrong_shape"))
        ).alias("status"),
    )


def archived_posts(parsed: DataFrame, tz: str = "UTC") -> DataFrame:
    """Extract deduplicated posts from the parsed lines, with the number of ``copies`` of each.

    Archived lines have no request context, so the wall ID comes from the item's ``owner_id``.
    """
    items = parsed.select(F.explode("items").alias("item"))
    posts = items.select(*post_columns("item.owner_id", tz))
    return posts.groupBy(*get_column_names("posts")).agg(F.count("*").alias("copies"))
