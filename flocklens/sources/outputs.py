"""Plain Parquet and JSON outputs that downstream tools read directly."""

import json
import logging
from collections.abc import Mapping, Sequence
from itertools import chain, count

from pyspark.sql import Column, DataFrame, SparkSession

from flocklens.sources import files

log = logging.getLogger(__name__)


def read_or_empty(template_df: DataFrame, path: str) -> DataFrame:
    """Read ``path`` with the schema of ``template_df``, or return an empty DataFrame if missing."""
    spark = template_df.sparkSession
    if not files.exists(spark, path):
        return template_df.limit(0)
    return (
        spark.read.schema(template_df.schema).parquet(path).select(*template_df.columns)
    )


def save(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. Fail if ``path`` already exists."""
    df.write.parquet(path)
    return read_or_empty(df, path)


def next_available_path(spark: SparkSession, path: str) -> str:
    """Return the first unused path among ``path``, ``path-2``, ``path-3`` and so on."""
    candidates = chain([path], (f"{path}-{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if not files.exists(spark, candidate)
    )


def append_new_rows(
    df: DataFrame,
    path: str,
    key: str,
    target_filter: Column | str = "true",
    partition_by: Sequence[str] = (),
) -> None:
    """Idempotently append rows whose ``key`` is not already in the target table.

    ``target_filter`` limits which existing rows are checked for matching keys.
    """
    new_df = df.join(
        read_or_empty(df, path).filter(target_filter).select(key), key, "left_anti"
    )
    # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
    writer = new_df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
    writer.mode("append").parquet(path)


def report_metrics(
    spark: SparkSession, metrics: Mapping[str, float | None], output_dir: str
) -> None:
    """Log how well a model did, and keep it as ``quality.json`` in ``folder``."""
    log.info("quality of %s: %s", output_dir, metrics)
    files.write_text_atomically(
        spark, f"{output_dir}/quality.json", json.dumps(metrics, indent=1)
    )
