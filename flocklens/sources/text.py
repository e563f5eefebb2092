"""Text I/O for id lists exchanged with the fetcher and the sharded archive of raw responses."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions.ids import parse_id
from flocklens.operators.ordering import with_row_number
from flocklens.operators.skew import anti_join


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``line_text`` with a 1-based ``line_no``, numbered in file path order."""
    lines = spark.read.text(path).select(
        F.col("value").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id().alias("order_in_block"),
    )
    sort_columns = ["file_path", "file_block_start", "order_in_block"]
    return with_row_number(lines, sort_columns, "line_no").select(
        "line_no", "line_text"
    )


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``user_id`` per line, keeping duplicates. An invalid line fails the read."""
    parse_error = F.raise_error(F.format_string("not a user id: '%s'", "value"))
    return spark.read.text(path).select(
        F.coalesce(parse_id("value"), parse_error).alias("user_id")
    )


def exclude_listed_users(df: DataFrame, path: str | None) -> DataFrame:
    """Drop rows whose ``user_id`` is in the id list at ``path``. No-op if ``path`` is None."""
    if path is None:
        return df
    return anti_join(df, read_id_list(df.sparkSession, path), ["user_id"])


def write_id_list(
    users: DataFrame,
    path: str,
    split_by: Sequence[str] = (),
    order_by: Sequence[str] = (),
) -> None:
    """Write one ``user_id`` per line, partitioned by ``split_by``.

    With ``order_by``, ids are sorted across each partition's files when read in file name order.
    """
    if order_by:
        sort_columns = [*split_by, *order_by]
        users = users.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    lines = users.select(*split_by, F.col("user_id").cast("string"))
    lines.write.partitionBy(*split_by).text(path)


def archive_responses(
    responses: DataFrame, path: str, order_by: str = "list_position"
) -> None:
    """Append each non-null ``body`` as a line to its ``shard`` folder, sorted by ``order_by``."""
    (
        responses.filter("body IS NOT NULL")
        .repartition("shard")
        .sortWithinPartitions("shard", order_by)
        .select("shard", "body")
        .write.mode("append")
        .partitionBy("shard")
        .text(path)
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read each archived line as ``body``, with ``shard`` parsed from its path (null if absent)."""
    shard = F.regexp_extract(
        "_metadata.file_path", "/shard=([0-9]+)/[^/]*$", 1
    ).try_cast("bigint")
    lines = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    return lines.select(shard.alias("shard"), F.col("value").alias("body"))
