"""Helpers for applying vectorised functions to a text column in size-bounded Arrow slices."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 19
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"


def normalize_text_column(name: str = "text") -> Column:
    """Cast a column to string, replace invalid UTF-8 and convert nulls to empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most ``slice_bytes`` plus its first text."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + 1)
    bounds = [
        *np.flatnonzero(np.diff(ends // slice_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, bounds, bounds[1:])


def _to_arrow_arrays(columns: Sequence, schema: pa.Schema) -> list[pa.Array]:
    arrays = (
        c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns
    )
    return [
        array.cast(dtype) if isinstance(array, pa.Array) else pa.array(array, dtype)
        for array, dtype in zip(arrays, schema.types, strict=True)
    ]


def _limit_arrow_batch_size(df: DataFrame) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def annotate(
    df: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column] = (),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF, without a shuffle.

    ``func`` receives a slice of each column in ``inputs`` and returns one sequence per output
    column. ``inputs`` defaults to the ``text`` column, and its first entry must be a text column.
    All other columns stay in the JVM.
    """
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        chunks = [pa.array([], pa.struct(arrow_schema))]
        for span in iter_text_slices(columns[0], slice_bytes):
            arrays = _to_arrow_arrays(
                func(*(column[span] for column in columns)), arrow_schema
            )
            chunks.append(pa.StructArray.from_arrays(arrays, fields=list(arrow_schema)))
        return pa.concat_arrays(chunks)

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it in a downstream filter.
    udf = F.arrow_udf(process_batch, spark_schema).asNondeterministic()
    temp_col = f"_{uuid4().hex}"
    annotated = df.withColumn(
        temp_col, udf(*(inputs or [normalize_text_column()]))
    ).drop(*spark_schema.names)
    return annotated.select("*", f"{temp_col}.*").drop(temp_col)


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition, producing any number of output rows.

    ``func`` receives an iterator of record batch slices with a non-null ``text`` column. Each item
    it yields holds one sequence per column of ``schema``.
    """
    _limit_arrow_batch_size(df)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[span] for batch in batches for span in iter_text_slices(batch["text"])
        )
        for columns in func(slices):
            yield pa.record_batch(
                _to_arrow_arrays(columns, arrow_schema), schema=arrow_schema
            )

    return df.withColumn("text", normalize_text_column()).mapInArrow(
        process_partition, spark_schema
    )


def combine_counts(
    tables: Iterable[pa.Table], max_rows: int = 1 << 20
) -> Iterator[list]:
    """Sum the last column, ``n``, by the other columns on the map side to reduce shuffle size."""

    def sum_counts(buffer: list[pa.Table]) -> pa.Table:
        *keys, _ = names = buffer[0].column_names
        grouped = pa.concat_tables(buffer).group_by(keys, use_threads=False)
        return (
            grouped.aggregate([("n", "sum")])
            .select([*keys, "n_sum"])
            .rename_columns(names)
        )

    buffer: list[pa.Table] = []
    for table in tables:
        buffer.append(table)
        if sum(map(len, buffer)) > max_rows:
            buffer = [sum_counts(buffer)]
            if len(buffer[0]) > max_rows // 2:
                yield buffer.pop().columns
    if buffer:
        yield sum_counts(buffer).columns
