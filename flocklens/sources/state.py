"""Atomic, resumable updates across multiple Parquet tables.

Plain Parquet has no transactions, and a table cannot be overwritten while it is being read. Each
transaction therefore writes only new folders, then commits a manifest listing the folders of every
table. Readers use the latest manifest and never see partial writes. Nothing is ever overwritten or
deleted. A state folder supports only one writer at a time.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import replace
from hashlib import sha256
from math import isqrt
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators.skew import (
    compute_max_salts,
    estimate_size_bytes,
    hint_hash_join_if_small,
    anti_join,
)
from flocklens.schemas import BUCKET_BY, DUPLICATE_TOLERANT_TABLES, UNSORTED_TABLES
from flocklens.sources import files
from flocklens.sources.scratch import new_scratch_path
from flocklens.sources.tables import (
    TableLocation,
    Tables,
    get_latest_version,
    open_tables,
    partition_of,
    get_manifest_path,
)

log = logging.getLogger(__name__)

# A table of n units gets sqrt(n) buckets, so bucket count and bucket size both stay manageable:
# 10 TB yields 17,000 buckets of 570 MB.
BUCKET_UNIT_BYTES = 32 * 2**10
# With fewer buckets, bucket pruning costs more than it saves.
MIN_BUCKETS = 6
# Each task writes only a few buckets. Concurrent file writers let it skip sorting by bucket.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_OPEN_FILES = "32"


class StateTransaction(Tables):
    """The tables as seen by an uncommitted transaction; ``before`` is its starting snapshot.

    The first write to an input table copies it in full, so the state no longer depends on it.
    """

    def __init__(self, before: Tables, version: int, folder: str) -> None:
        super().__init__(
            before.spark, dict(before.locations), dict(before.last_batches)
        )
        self.before = before
        self.version = version
        self.folder = folder

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table with ``rows`` and return the written rows."""
        schema = ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)
        self.locations[name] = TableLocation(schema, [], partition_by)
        return self._swap(name, [], rows)

    def append(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Append ``rows`` to a log without rewriting existing rows, and return the written rows."""
        if name not in self:
            return self.replace(name, rows, partition_by)
        self.adopt(name)
        return self._swap(name, [], rows)

    def append_as(self, name: str, rows: DataFrame, subtable: str) -> None:
        """Append ``rows`` and register just those rows as ``subtable``, writing them only once."""
        existing_folders = []
        if name in self:
            self.adopt(name)
            existing_folders = self.locations[name].folders
        self.append(name, rows)
        new_folders = sorted(
            set(self.locations[name].folders).difference(existing_folders)
        )
        self.locations[subtable] = replace(
            self.locations[name], folders=new_folders, includes=[]
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, partition_by: str, values: Iterable[object]
    ) -> None:
        """Overwrite the partitions listed in ``values`` with ``rows``.

        Every row must belong to a listed partition. A listed partition with no new rows is emptied.
        """
        if name not in self:
            self.replace(name, rows, partition_by)
        else:
            partitions = set(map(str, values))
            self._swap(
                name,
                [f for f in self.folders(name) if partition_of(f) in partitions],
                rows,
            )

    def replace_keys(
        self, name: str, rows: DataFrame, keys: DataFrame, bucket_by: Sequence[str] = ()
    ) -> None:
        """Replace all rows matching ``keys`` with ``rows``, rewriting only the affected buckets.

        A key with no new rows is deleted. Every row's key must be non-null and present in ``keys``.
        ``bucket_by`` lists expressions over the key. It defaults to the table's ``BUCKET_BY``
        entry, or to the key columns if there is none.
        """
        if name not in self:
            self.replace(name, rows)
            return
        bucket_by = bucket_by or BUCKET_BY.get(name, sorted(keys.columns))
        needs_full_rewrite = self._rebucket(name, bucket_by)
        affected_folders = (
            self.folders(name) if needs_full_rewrite else self._folders_with(name, keys)
        )
        existing = self._read(name, affected_folders)
        salts = compute_max_salts(existing, keys)
        keys = hint_hash_join_if_small(existing, keys)
        unchanged = anti_join(
            self._without_idle_repeats(name, existing), keys, keys.columns, salts
        )
        self._swap(name, affected_folders, unchanged.unionByName(rows), bucket_by)

    def adopt(self, name: str) -> None:
        """Copy an input table into the state. No-op if the state already manages the table."""
        if self.locations[name].is_input:
            if bucket_by := BUCKET_BY.get(name, ()):
                self._rebucket(name, bucket_by)
            input_folders = self.locations[name].folders
            rows = self._without_idle_repeats(name, self._read(name, input_folders))
            self._swap(name, input_folders, rows, bucket_by)

    def include(self, name: str, subtable: str) -> None:
        """Include ``subtable`` in all future reads of ``name``. Their schemas must match."""
        self.adopt(name)
        location = self.locations[name]
        self.locations[name] = replace(
            location, includes=sorted({*location.includes, subtable})
        )

    def remember(self, name: str, copy: str) -> None:
        """Snapshot the table's current folders as table ``copy``, unless it already exists."""
        self.adopt(name)
        self.locations.setdefault(copy, self.locations[name])

    def merge_folders(self, name: str) -> None:
        """Compact each partition fragmented by appends into a single folder."""
        folders = self.locations[name].folders
        counts = Counter(map(partition_of, folders))
        if fragmented := [
            folder for folder in folders if counts[partition_of(folder)] > 1
        ]:
            self._swap(name, fragmented, self._read(name, fragmented))

    def _without_idle_repeats(self, name: str, rows: DataFrame) -> DataFrame:
        return (
            rows.distinct()
            if self.locations[name].is_input and name in DUPLICATE_TOLERANT_TABLES
            else rows
        )

    def _rebucket(self, name: str, bucket_by: Sequence[str]) -> bool:
        """Increase the bucket count if needed. Return whether the table must be fully rewritten."""
        location = self.locations[name]
        size = (
            location.size if location.buckets > 1 else estimate_size_bytes(self[name])
        )
        num_buckets = isqrt(size // BUCKET_UNIT_BYTES)
        if num_buckets < max(MIN_BUCKETS, 2 * location.buckets):
            return False
        bucket_expr = f"pmod(xxhash64({', '.join(bucket_by)}), {num_buckets})"
        self.locations[name] = replace(
            location, partition_by=bucket_expr, buckets=num_buckets, size=size
        )
        return True

    def _swap(
        self,
        name: str,
        old_folders: list[str],
        rows: DataFrame,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write ``rows`` to new folders that replace ``old_folders``, and read them back."""
        location = self.locations[name]
        folder = f"{self.folder}/{name}-{uuid4().hex[:12]}"
        if location.partition_by:
            rows = rows.withColumn("part", F.expr(location.partition_by))
            if location.buckets > 1:
                # Rebalance to write small buckets as single files and split skewed ones over tasks.
                rows = rows.hint("rebalance", "part")
                _write_buckets(rows, folder, None if name in UNSORTED_TABLES else order)
            else:
                rows.write.partitionBy("part").parquet(folder)
            new_folders = files.glob_directories(self.spark, f"{folder}/part=*")
        else:
            rows.write.parquet(folder)
            new_folders = [folder]

        written = self._read(name, new_folders)
        size = location.size
        if location.buckets > 1:
            size = max(
                0,
                size
                + estimate_size_bytes(written)
                - estimate_size_bytes(self._read(name, old_folders)),
            )
        folders = sorted(
            set(location.folders).difference(old_folders).union(new_folders)
        )
        self.locations[name] = replace(
            location, folders=folders, size=size, is_input=False
        )
        return written


def _write_buckets(rows: DataFrame, folder: str, order: Sequence[str] | None) -> None:
    """Write Parquet partitioned by ``part``, without sorting if ``order`` is None."""
    if order is not None:
        rows = rows.sortWithinPartitions("part", *map(F.expr, order))
        rows.write.partitionBy("part").parquet(folder)
        return
    conf = rows.sparkSession.conf
    previous_value = conf.get(_OPEN_FILES_SETTING)
    conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
    try:
        rows.write.partitionBy("part").parquet(folder)
    finally:
        conf.set(_OPEN_FILES_SETTING, previous_value)


def _fingerprint_setting(setting: object) -> object:
    """Return a fingerprint of a job setting. For a DataFrame, count and hash its distinct rows."""
    if isinstance(setting, DataFrame):
        return tuple(
            setting.distinct().selectExpr("count(*)", "bit_xor(xxhash64(*))").first()
        )
    return (
        list(map(_fingerprint_setting, setting))
        if isinstance(setting, list | tuple)
        else setting
    )


Steps = Mapping[str, Callable[[StateTransaction], object]]
"""A job's steps by name, in execution order. Steps share data through the transaction's tables."""


class StateFolder:
    """A folder of managed tables. Tables not yet stored in it are read from ``data_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        data_dir: str | None = None,
        first_scan: int | None = None,
    ) -> None:
        self.spark = spark
        self.folder = files.qualify_path(
            spark, folder or new_scratch_path(spark, "state")
        )
        self.inputs = (
            open_tables(spark, data_dir, first_scan) if data_dir else Tables(spark, {})
        )

    def current(self) -> Tables:
        """Return the tables at the latest committed version."""
        return self._tables(get_latest_version(self.spark, self.folder))

    def apply(
        self, job: str, steps: Steps, settings: object = None
    ) -> StateTransaction:
        """Run the steps, then commit all their writes atomically.

        If the same job with the same ``settings`` was interrupted since the last commit, resume
        from that attempt's checkpoints and skip its completed steps.
        """
        version = get_latest_version(self.spark, self.folder)
        fingerprint = repr(
            (list(steps), _fingerprint_setting(settings), self.inputs.locations)
        ).encode()
        folder = f"{self.folder}/runs/{version + 1:09d}-{job}-{sha256(fingerprint).hexdigest()[:8]}"
        txn = StateTransaction(self._tables(version), version + 1, folder)
        for name, step in steps.items():
            checkpoint_path = f"{folder}/{name}.json"
            if files.exists(self.spark, checkpoint_path):
                log.info("%s: %s was finished by an earlier attempt", job, name)
                checkpoint = Tables.load(self.spark, checkpoint_path)
                txn.locations, txn.last_batches = (
                    checkpoint.locations,
                    checkpoint.last_batches,
                )
            else:
                step(txn)
                txn.save(checkpoint_path)
        txn.save(get_manifest_path(self.folder, txn.version))
        log.info("%s: version %d of %s is current", job, txn.version, self.folder)
        return txn

    def compact(self) -> StateTransaction:
        """Compact the small folders that a long-running stream accumulates in its log tables."""

        def compact_tables(txn: StateTransaction) -> None:
            for name, location in txn.before.locations.items():
                if not location.is_input:
                    txn.merge_folders(name)

        return self.apply("compact", {"rewrite": compact_tables})

    def obsolete_folders(self) -> list[str]:
        """List data folders of past transactions that the current version no longer references."""
        version = get_latest_version(self.spark, self.folder)
        locations = self._tables(version).locations.values()
        referenced = {folder for table in locations for folder in table.folders}
        uncommitted_prefix = f"{self.folder}/runs/{version + 1:09d}"
        partition_roots = {
            folder.rpartition("/part=")[0]
            for folder in referenced
            if partition_of(folder)
        }
        candidates = []
        for folder in files.glob_directories(self.spark, f"{self.folder}/runs/*/*"):
            is_partition_root = folder in partition_roots
            candidates += (
                files.glob_directories(self.spark, f"{folder}/part=*")
                if is_partition_root
                else [folder]
            )
        return [
            folder
            for folder in candidates
            if folder < uncommitted_prefix and folder not in referenced
        ]

    def _tables(self, version: int) -> Tables:
        tables = Tables(self.spark, {})
        if version:
            tables = Tables.load(self.spark, get_manifest_path(self.folder, version))
        for name, location in self.inputs.locations.items():
            if name not in tables or tables.locations[name].is_input:
                tables.locations[name] = replace(location, is_input=True)
        return tables
