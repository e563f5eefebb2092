"""I/O for the landing directory, where the fetcher writes API responses as JSON Lines."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.functions.bodies import is_well_formed, parse_json, unwrap_response
from flocklens.schemas import TABLE_SCHEMAS, get_column_names
from flocklens.sources import files
from flocklens.sources.outputs import read_or_empty
from flocklens.sources.tables import open_tables

ORIGINALS, QUARANTINE = "originals", "quarantine"


def write_responses(responses_df: DataFrame, path: str) -> None:
    """Append responses to a landing directory, with request context and the body as a string."""
    writer = responses_df.select(*get_column_names("responses")).write.mode("append")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)


def read_responses(
    spark: SparkSession, path: str, method: str | None = None, unwrap: bool = True
) -> DataFrame:
    """Read landed JSON lines as ``responses`` rows, optionally filtered by ``method``.

    A response without request context populates ``body`` and leaves the context columns null.
    Malformed JSON is flagged with ``is_corrupt``. Every row keeps its raw ``line``. ``unwrap``
    strips the outer ``response`` envelope from each body.
    """
    record = parse_json("line", f"struct<{TABLE_SCHEMAS['responses']}>")
    df = spark.read.text(path).toDF("line").select("line", F.inline(F.array(record)))
    lacks_context = F.expr("response_id IS NULL AND method IS NULL AND body IS NULL")
    df = df.withColumn("is_corrupt", lacks_context & ~is_well_formed("line"))
    body = F.when(lacks_context & ~F.col("is_corrupt"), F.col("line")).otherwise(
        F.col("body")
    )
    df = df.withColumn("body", unwrap_response(body) if unwrap else body)
    if method is not None:
        df = df.filter(F.col("method") == method)
    return df.select(*get_column_names("responses"), "is_corrupt", "line")


def read_raw_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read responses with their original bodies. The result may contain duplicates.

    If ``ingest_landing`` wrote ``data_dir``, its table holds only accepted responses, with wall
    dumps unwrapped. Original dumps and superseded or quarantined responses are then read from
    sibling directories.
    """
    responses_df = open_tables(spark, data_dir)["responses"]
    if not files.exists(spark, f"{data_dir}/{ORIGINALS}"):
        return responses_df
    archived_dfs = (
        read_or_empty(responses_df, f"{data_dir}/{name}")
        for name in (ORIGINALS, QUARANTINE)
    )
    return reduce(
        DataFrame.union, archived_dfs, responses_df.filter("method <> 'dump'")
    )


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str = "responses",
    file_format: str = "json",
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read files arriving in ``path`` as a streaming DataFrame with the schema of ``table``."""
    reader = spark.readStream.format(file_format).schema(TABLE_SCHEMAS[table])
    if max_bytes_per_batch is not None:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.load(path)
