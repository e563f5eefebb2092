"""Read stored tables from an input folder or a state folder."""

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.operators.skew import (
    compute_max_salts,
    hint_hash_join_if_small,
    semi_join,
)
from flocklens.schemas import TABLE_SCHEMAS, get_column_names
from flocklens.sources import files


def partition_of(folder: str) -> str | None:
    """Return the partition value of a ``part=<value>`` folder, or None for any other folder."""
    _, marker, value = folder.rpartition("/part=")
    return value if marker and "/" not in value else None


@dataclass(frozen=True)
class TableLocation:
    """The Parquet folders that make up one table.

    If ``partition_by`` is set, each folder holds one value of that expression. When ``buckets``
    exceeds 1, the expression is a hash of the key and ``size`` is the table size in bytes. Tables
    in ``includes`` are read as part of this one. ``is_input`` marks externally managed files, and
    ``condition`` is a filter applied on read.
    """

    schema: str
    folders: list[str]
    partition_by: str | None = None
    buckets: int = 1
    size: int = 0
    includes: list[str] = field(default_factory=list)
    is_input: bool = False
    condition: str = "true"


@dataclass
class Tables:
    """A consistent snapshot of tables, read by name: ``tables["posts"]``. Reads are plain scans."""

    spark: SparkSession
    locations: dict[str, TableLocation]
    last_batches: dict[str, int] = field(default_factory=dict)

    def __contains__(self, name: str) -> bool:
        return name in self.locations

    def __getitem__(self, name: str) -> DataFrame:
        return self._read(name, self.folders(name))

    def folders(self, name: str) -> list[str]:
        """Return the folders of a table and of the tables it includes."""
        table_names = [name, *self.locations[name].includes]
        return [
            folder for table in table_names for folder in self.locations[table].folders
        ]

    def since(self, name: str, min_partition: int | None) -> DataFrame:
        """Read the numeric partitions from ``min_partition`` onward, or no rows if it is None."""
        folders = self.folders(name) if min_partition is not None else []
        return self._read(
            name, [f for f in folders if int(partition_of(f)) >= min_partition]
        )

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys``, reading only the buckets for those keys."""
        candidates = self._read(name, self._folders_with(name, keys))
        salts = compute_max_salts(candidates, keys)
        return semi_join(
            candidates, hint_hash_join_if_small(candidates, keys), keys.columns, salts
        )

    def _read(self, name: str, folders: list[str]) -> DataFrame:
        location = self.locations[name]
        df = (
            self.spark.read.schema(location.schema)
            .parquet(*folders)
            .filter(location.condition)
        )
        if name in TABLE_SCHEMAS and df.columns != get_column_names(name):
            # Restore the declared column order, since Spark puts partition columns last.
            df = df.select(*get_column_names(name))
        return df

    def _folders_with(self, name: str, keys: DataFrame) -> list[str]:
        location = self.locations[name]
        if location.buckets == 1:
            return self.folders(name)
        dtypes = dict(self._read(name, []).dtypes)
        typed_keys = keys.select(
            *(F.col(column).cast(dtypes[column]) for column in keys.columns)
        )
        buckets = set(
            typed_keys.selectExpr(
                f"collect_set(string({location.partition_by}))"
            ).first()[0]
        )
        return [
            folder for folder in location.folders if partition_of(folder) in buckets
        ]

    def check(self, names: Iterable[str]) -> None:
        """Raise ``ValueError`` if any table is unreadable or lacks a declared column or type."""
        errors = []
        for name in names:
            try:
                actual_types = dict(
                    self.spark.read.parquet(*self.locations[name].folders).dtypes
                )
            except AnalysisException as error:
                errors.append(f"{name} cannot be read ({error.getCondition()})")
                continue
            errors += [
                f"{name}.{column} is {actual_types.get(column, 'missing')}, expected {expected_type}"
                for column, expected_type in self[name].dtypes
                if actual_types.get(column) != expected_type
            ]
        if errors:
            raise ValueError("; ".join(errors))

    def save(self, path: str) -> None:
        """Atomically write a manifest of table locations and last batch ids."""
        locations = {
            name: asdict(location) for name, location in self.locations.items()
        }
        manifest = {"tables": locations, "last_batches": self.last_batches}
        files.write_text_atomically(self.spark, path, json.dumps(manifest, indent=1))

    @staticmethod
    def load(spark: SparkSession, path: str) -> "Tables":
        """Load the tables from a manifest written by ``save``."""
        manifest = json.loads(files.read_text(spark, path))
        locations = {
            name: TableLocation(**fields) for name, fields in manifest["tables"].items()
        }
        return Tables(spark, locations, manifest["last_batches"])


def get_manifest_path(folder: str, version: int) -> str:
    """Return the manifest path for one version of a state folder."""
    return f"{folder}/versions/{version:09d}.json"


def get_latest_version(spark: SparkSession, folder: str) -> int:
    """Return a state folder's latest version number, or 0 if it has none.

    Version numbers are contiguous, so a binary search avoids listing a long history.
    """
    low, high = 0, 1
    while files.exists(spark, get_manifest_path(folder, high)):
        low, high = high, 2 * high
    while high - low > 1:
        mid = (low + high) // 2
        if files.exists(spark, get_manifest_path(folder, mid)):
            low = mid
        else:
            high = mid
    return low


def open_tables(
    spark: SparkSession, folder: str, first_scan: int | None = None
) -> Tables:
    """Open a folder's latest state version, falling back to its ``<table>.parquet`` inputs.

    If ``first_scan`` is set, older scans are pruned when reading ``responses``.
    """
    folder = files.qualify_path(spark, folder)
    if version := get_latest_version(spark, folder):
        tables = Tables.load(spark, get_manifest_path(folder, version))
    else:
        tables = Tables(spark, {})
        for name, schema in TABLE_SCHEMAS.items():
            tables.locations[name] = TableLocation(
                schema, [f"{folder}/{name}.parquet"], is_input=True
            )
    if "responses" in tables:
        scan_filter = "true" if first_scan is None else f"scan_id >= {first_scan:d}"
        tables.locations["responses"] = replace(
            tables.locations["responses"], condition=scan_filter
        )
    return tables
