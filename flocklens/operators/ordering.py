"""Row numbers, ranks and running totals that never sort a whole table or group in one task.

Rows are range-partitioned and materialized, which fixes the partition boundaries. Each partition
is then numbered independently and offset by the size of the preceding partitions. The only window
that spans partitions processes one row per partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flocklens.functions.columns import ColumnOrName
from flocklens.sources.scratch import materialize

Order = Sequence[ColumnOrName]

# Up to this many rows per group, Spark applies a window group limit map-side, before the shuffle.
_MAP_SIDE_LIMIT = 1000


def _assign_slices(
    df: DataFrame, order_by: Order, group_cols: Sequence[str]
) -> DataFrame:
    """Range-partition and add ``_slice`` (partition ID) and ``_row`` (consecutive within it)."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_row": F.monotonically_increasing_id(),
    }
    return materialize(sorted_df.withColumns(id_cols))


def _with_offsets(
    partitioned: DataFrame, weight: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Add the partition's ``_first_row``, preceding weight ``_before`` and the group's ``_total``."""
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        partitioned.groupBy(*group_cols, "_slice")
        .agg(F.sum(weight).alias("_weight"), F.min("_row").alias("_first_row"))
        .withColumn(
            "_before",
            F.sum("_weight").over(group_window.orderBy("_slice")) - F.col("_weight"),
        )
        .withColumn("_total", F.sum("_weight").over(group_window))
    )
    # Wrap the key columns in a struct to make the join null-safe.
    join_key = F.struct(*group_cols, "_slice").alias("_part")
    return partitioned.select("*", join_key).join(
        offsets.select("*", join_key).drop(*group_cols, "_slice"), "_part"
    )


def with_row_number(
    df: DataFrame,
    order_by: Order,
    output_col: str,
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group. ``order_by`` must have no ties.

    ``size`` names an optional column for the group's row count. Null keys form their own group.
    """
    row_number = F.expr("_before + _row - _first_row + 1").alias(output_col)
    extra_cols = [F.col("_total").alias(size)] if size else []
    offset_df = _with_offsets(
        _assign_slices(df, order_by, group_cols), F.lit(1), group_cols
    )
    return offset_df.select(*df.columns, row_number, *extra_cols)


def with_rank(df: DataFrame, order_by: Order, output_col: str) -> DataFrame:
    """Add a 1-based rank ordered by ``order_by``; ties share a rank and leave a gap."""
    rank = F.col("_before") + F.rank().over(
        Window.partitionBy("_slice").orderBy(*order_by)
    )
    offset_df = _with_offsets(_assign_slices(df, order_by, ()), F.lit(1), ())
    return offset_df.select(*df.columns, rank.alias(output_col))


def with_running_total(
    df: DataFrame,
    weight_col: str,
    order_by: Order,
    output_col: str,
    group_cols: Sequence[str] = (),
    size: str | None = None,
) -> DataFrame:
    """Add the cumulative sum of ``weight_col``, including the current row and its ties.

    ``size`` names an optional column for the group total. Tied rows share a partition, so
    aggregate by ``order_by`` first to avoid skew.
    """
    partition_window = Window.partitionBy(*group_cols, "_slice").orderBy(*order_by)
    running_total = (F.col("_before") + F.sum(weight_col).over(partition_window)).alias(
        output_col
    )
    extra_cols = [F.col("_total").alias(size)] if size else []
    offset_df = _with_offsets(
        _assign_slices(df, order_by, group_cols), F.col(weight_col), group_cols
    )
    return offset_df.select(*df.columns, running_total, *extra_cols)


def get_top_n(
    df: DataFrame,
    n: int,
    order_by: Order,
    group_cols: Sequence[str] = (),
    output_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group, or of the table, with a 1-based row number."""
    if n >= _MAP_SIDE_LIMIT:
        top_rows = with_row_number(df, order_by, output_col, group_cols).filter(
            F.col(output_col) <= n
        )
        return top_rows.withColumn(output_col, F.col(output_col).cast("int"))
    if not group_cols:
        df = df.orderBy(*order_by).limit(n)
    row_number = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= n)


def get_last_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``."""
    return get_top_n(
        df, 1, [F.desc(name) for name in order_by], key_cols, "_place"
    ).drop("_place")


def compute_exact_median(
    df: DataFrame, value_col: str, group_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Compute the exact median of each group's non-null values, at any cardinality."""
    histogram = (
        df.filter(F.col(value_col).isNotNull()).groupBy(*group_cols, value_col).count()
    )
    cumulative = with_running_total(
        histogram, "count", [value_col], "reached", group_cols, size="n"
    )
    lower = F.min(F.when(F.expr("2 * reached >= n"), F.col(value_col)))
    upper = F.min(F.when(F.expr("2 * reached > n"), F.col(value_col)))
    return cumulative.groupBy(*group_cols).agg(((lower + upper) / 2).alias(output_col))
