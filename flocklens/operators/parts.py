"""Repartitioning that scales the partition count with data volume to keep task size stable."""

from pyspark.sql import DataFrame


def repartition_by_row_count(
    df: DataFrame, n_rows: int, rows_per_partition: int, *keys: str
) -> DataFrame:
    """Repartition about ``n_rows`` rows by ``keys``, targeting ``rows_per_partition`` rows each.

    Adaptive query execution sizes partitions by compressed bytes and never splits one for an
    aggregation. Narrow rows compress so well that the aggregation's hash table can be many times
    larger than the partition's compressed size.
    """
    default_parallelism = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(default_parallelism, n_rows // rows_per_partition + 1), *keys
    )
