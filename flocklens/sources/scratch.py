"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A materialized table survives executor loss and, unlike a cached one, gives the optimizer accurate
size statistics, column pruning and filter pushdown. Each table is written to a unique directory
that is deleted when the application exits.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from flocklens.sources import files

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flocklens-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/flocklens-{purpose}-{uuid4().hex}"


def _write_to_scratch(rows: DataFrame) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    return spark.read.schema(rows.schema).parquet(path), path


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to scratch storage and read them back to truncate the lineage."""
    return _write_to_scratch(rows)[0]


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def end_phase(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with immediate shuffle file cleanup enabled."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def materialize_bucketed(rows: DataFrame, key: str) -> DataFrame:
    """Materialize like ``end_phase``, bucketing so joins on ``key`` alone do not reshuffle it.

    The table has one bucket per shuffle partition. Spark only reads bucketing metadata from the
    catalog, so an external table is registered briefly; dropping it leaves the files in place.
    """
    spark = rows.sparkSession
    table_name = f"spark_catalog.default.flocklens_{uuid4().hex}"
    limit_confs = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.bucketing.maxBuckets",
    )
    num_buckets = min(int(spark.conf.get(conf)) for conf in limit_confs)
    path = new_scratch_path(spark, "table")
    writer = rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    with _shuffle_cleanup_enabled(spark):
        writer.saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, path)
        )
    fs, hadoop_path = files.get_filesystem_and_path(spark, path)
    fs.deleteOnExit(hadoop_path)
    try:
        return spark.table(table_name).toDF(*rows.columns)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def passing_tables() -> Iterator[Materializer]:
    """Yield a materializer like ``end_phase`` whose tables are deleted when the context exits.

    The DataFrames it returns must not be read after the ``with`` block.
    """
    cleanup_paths = []

    def materialize_scoped(rows: DataFrame) -> DataFrame:
        with _shuffle_cleanup_enabled(rows.sparkSession):
            materialized_df, path = _write_to_scratch(rows)
        cleanup_paths.append(files.get_filesystem_and_path(rows.sparkSession, path))
        return materialized_df

    try:
        yield materialize_scoped
    finally:
        for fs, hadoop_path in cleanup_paths:
            fs.delete(hadoop_path, True)


class IterationCheckpoint:
    """Checkpoint for an iterative job's state. Only the latest version is retained."""

    def __init__(self) -> None:
        self._own_folder: str | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Write a new checkpoint, then delete the previous one, which must not be read again."""
        previous_path = self._own_folder
        materialized_df, self._own_folder = _write_to_scratch(rows)
        if previous_path:
            fs, hadoop_path = files.get_filesystem_and_path(
                rows.sparkSession, previous_path
            )
            fs.delete(hadoop_path, True)
        return materialized_df
