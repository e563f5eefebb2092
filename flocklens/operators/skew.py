"""Skew-resistant joins and pair generation for data with hot keys."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16
TILE_SIZE = 64
# Hot key detection samples twice this many rows per shuffle partition.
_SAMPLE_PER_SALT = 50
_LOOP_BROADCAST_BYTES = 256 << 10
# A row of ids takes a few bytes in Parquet but over a hundred in an aggregation hash table.
_AGGREGATION_GROWTH = 16
_MOST_TASKS_PER_PARTITION = 8
# A join's hash table cannot spill, so cap the on-disk size of the keys per shuffle partition.
_HASHED_BYTES = 1 << 20


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate, based on file sizes, without triggering a job."""
    return int(str(rows._jdf.queryExecution().analyzed().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def compute_max_salts(stored: DataFrame, per_key: DataFrame) -> int:
    """Return the max salt count keeping replicated ``per_key`` smaller than a file-backed table."""
    return max(
        1, min(SALTS, estimate_size_bytes(stored) // (estimate_size_bytes(per_key) + 1))
    )


def repartition_for_aggregation(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition file-backed rows before an aggregation with about as many groups as rows.

    Otherwise, partial aggregation makes each scan task hold every group in its file split. The
    partition count scales with the input size, and AQE does not coalesce the partitions.
    """
    split_bytes = (
        rows.sparkSession._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    max_partitions = _MOST_TASKS_PER_PARTITION * _get_shuffle_partitions(rows)
    target_partitions = (
        _AGGREGATION_GROWTH * estimate_size_bytes(rows) // split_bytes + 1
    )
    return rows.repartition(min(target_partitions, max_partitions), *keys)


def hint_hash_join_if_small(stored: DataFrame, keys: DataFrame) -> DataFrame:
    """Hint a shuffle hash join if ``keys`` is small, to avoid sorting ``stored``.

    Once salted, ``keys`` must fit within a quarter of ``stored`` and the per-partition size cap.
    """
    max_bytes = min(
        estimate_size_bytes(stored) // 4, _HASHED_BYTES * _get_shuffle_partitions(keys)
    )
    is_small = SALTS * estimate_size_bytes(keys) <= max_bytes
    return keys.hint("shuffle_hash") if is_small and not fits_broadcast(keys) else keys


def _get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def skew_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salts: int = SALTS,
) -> DataFrame:
    """Join ``rows``, which may contain hot keys, to a table with few rows per key.

    ``how`` is inner, left, left_semi or left_anti. If ``per_key`` is within the session's
    broadcast threshold, Spark broadcasts it and avoids a shuffle. Otherwise each key's rows are
    distributed over ``salts`` partitions, and its ``per_key`` rows are replicated to each.

    Salting also gives both sides a shuffle that no other stage reuses, which AQE requires before
    it can split any remaining skewed partitions. ``salts=1`` relies on AQE alone and replicates
    nothing; use it when the two sides are about the same size.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(per_key):
        return rows.join(per_key, join_keys, how)
    # Unlike a random salt, a row hash keeps partitioning deterministic across task retries.
    row_hash = F.xxhash64(*join_keys, *(_get_salt_columns(rows) if salts > 1 else ()))
    salted = rows.withColumn("_salt", F.pmod(row_hash, F.lit(salts)).cast("int"))
    replicated = per_key.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1)))
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def balanced_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salts: Column | None = None,
) -> DataFrame:
    """Join like ``skew_join`` but salt only hot keys, for a ``per_key`` too large to replicate.

    Each key is split into as many buckets as needed to keep them within half an average partition.
    Key frequencies come from a sample, which affects the plan but not the result. ``rows`` is read
    three times, so it should be materialized. Iterative callers can run ``compute_salt_count``
    once and pass the result as ``salts``.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(per_key):
        return rows.join(per_key, join_keys, how)
    salted, replicated = _salt_join_inputs(rows, per_key, join_keys, salts)
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def iterative_join(
    rows: DataFrame,
    per_key: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    salts: Column | None = None,
) -> DataFrame:
    """Join like ``balanced_join``, for a ``per_key`` that is rebuilt on every iteration.

    Each broadcast is first collected on the driver, and a loop creates hundreds of them. Only very
    small tables may therefore be broadcast; anything larger uses a sort-merge join.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    if estimate_size_bytes(per_key) <= _LOOP_BROADCAST_BYTES:
        return balanced_join(rows, per_key, join_keys, how, salts)
    salted, replicated = _salt_join_inputs(rows, per_key, join_keys, salts)
    return salted.join(replicated.hint("merge"), [*join_keys, "_salt"], how).drop(
        "_salt"
    )


def _salt_join_inputs(
    rows: DataFrame, per_key: DataFrame, keys: list[str], salts: Column | None
) -> tuple[DataFrame, DataFrame]:
    salts = compute_salt_count(rows, *keys) if salts is None else salts
    salted = rows.withColumn(
        "_salt", F.pmod(F.xxhash64(*keys, *_get_salt_columns(rows)), salts)
    )
    replicated = per_key.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), salts - 1))
    )
    return salted, replicated


def compute_salt_count(rows: DataFrame, *keys: str) -> Column:
    """Return each key's salt count. At most two keys per shuffle partition get multiple salts."""
    key_hash = F.xxhash64(*keys)
    num_buckets = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLE_PER_SALT * num_buckets / max(rows.count(), 1))
    counts = (
        rows.select(key_hash.alias("key"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .count()
    )
    keys_by_salt_count = defaultdict(list)
    for key, count in (
        counts.filter(F.col("count") > _SAMPLE_PER_SALT).coalesce(1).take(num_buckets)
    ):
        keys_by_salt_count[1 << (count // _SAMPLE_PER_SALT).bit_length()].append(key)
    cases = (
        F.when(key_hash.isin(hot_keys), salts)
        for salts, hot_keys in sorted(keys_by_salt_count.items())
    )
    return F.coalesce(*cases, F.lit(1))


def _get_salt_columns(rows: DataFrame) -> list[str]:
    """Return the columns to hash, excluding variable-length types so they can still be pruned."""
    excluded_types = ("string", "binary", "array", "map")
    return [
        name
        for name, dtype in rows.dtypes
        if not any(t in dtype for t in excluded_types)
    ]


def semi_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], salts: int = SALTS
) -> DataFrame:
    """Return the rows whose ``on`` columns have a match in ``keys``."""
    return skew_join(rows, keys.select(*on), on, "left_semi", salts).select(
        *rows.columns
    )


def anti_join(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], salts: int = SALTS
) -> DataFrame:
    """Return the rows whose ``on`` columns have no match in ``keys``."""
    return skew_join(rows, keys.select(*on), on, "left_anti", salts).select(
        *rows.columns
    )


def with_hot_key_count(rows: DataFrame, key: str) -> DataFrame:
    """Add ``load``: the key's row count if it exceeds ``TILE_SIZE``, otherwise 0."""
    hot_keys = (
        rows.groupBy(key)
        .agg(F.count("*").alias("load"))
        .filter(F.col("load") > TILE_SIZE)
    )
    return skew_join(rows, hot_keys, key, "left").fillna(0, ["load"])


def tiled_pairs(
    rows: DataFrame, key: str, item: Column, is_left: Column, is_right: Column
) -> DataFrame:
    """Cross join the ``is_left`` and ``is_right`` items within each key, tile by tile.

    ``rows`` must have a ``load`` column (see ``with_hot_key_count``). A regular key fits in one
    tile. A hot key's items are hashed into tiles of about ``TILE_SIZE``, and the tile pairs are
    shuffled before being exploded to spread the work across the cluster. Identical tile pairs,
    such as those from a farm of cloned accounts, are exploded only once. Returns ``left``,
    ``right`` and ``copies``, the number of keys that the row represents.
    """
    item_lists = [
        F.sort_array(F.collect_list(F.when(is_side, item))).alias(name)
        for name, is_side in (("left", is_left), ("right", is_right))
    ]
    regular_pairs = (
        rows.filter("load = 0")
        .groupBy(key)
        .agg(*item_lists)
        .selectExpr("left", "right", "1L")
    )

    tile_count = F.expr(f"load div {TILE_SIZE} + 1")
    tile_id = F.pmod(F.xxhash64(item), tile_count).alias("tile")
    tiles = rows.filter("load > 0").groupBy(key, "load", tile_id).agg(*item_lists)
    hot_key_pairs = (
        tiles.filter("size(left) > 0")
        .select(
            key, "left", F.explode(F.sequence(F.lit(0), tile_count - 1)).alias("tile")
        )
        .join(tiles.filter("size(right) > 0").drop("left"), [key, "tile"])
        .groupBy("left", "right")
        .agg(F.count("*").alias("copies"))
    )
    pairs = hot_key_pairs.union(regular_pairs).withColumn("left", F.explode("left"))
    return pairs.withColumn("right", F.explode("right"))
