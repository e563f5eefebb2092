"""Column expressions for account ids.

Users and groups have separate id spaces. The social network encodes an account as a signed id,
positive for users; the stored tables use the absolute id and a 0/1 user flag.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flocklens.functions.columns import ColumnOrName, as_column


def signed_id(abs_id: ColumnOrName, is_user: ColumnOrName) -> Column:
    """Combine an absolute id and its user flag into a signed id."""
    abs_id = as_column(abs_id)
    return F.when(as_column(is_user) == 1, abs_id).otherwise(-abs_id)


def split_id(signed: ColumnOrName, id_name: str, flag_name: str) -> list[Column]:
    """Split a signed id into its absolute id and user flag; id 0 is not a user."""
    signed = as_column(signed)
    return [
        F.abs(signed).alias(id_name),
        F.when(signed > 0, 1).otherwise(0).alias(flag_name),
    ]


def post_wall_id() -> Column:
    """Return the signed ``wall_id`` column for the posts table."""
    return signed_id("source_id", "is_posted_by_user").alias("wall_id")


def reaction_wall_id() -> Column:
    """Return the signed ``wall_id`` column for the reactions table."""
    return signed_id("target_id", "is_target_a_user").alias("wall_id")


def parse_id(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer, ignoring surrounding spaces and tabs; null if invalid."""
    return F.regexp_extract(text, r"\A[ \t]*([+-]?[0-9]+)[ \t]*\z", 1).try_cast(
        "bigint"
    )


def photo_key(owner_id: ColumnOrName, photo_id: ColumnOrName) -> Column:
    """Build a globally unique photo key, such as ``-4057_810716``; null if either id is null."""
    owner, photo = (as_column(part).cast("string") for part in (owner_id, photo_id))
    return F.concat(owner, F.lit("_"), photo)
