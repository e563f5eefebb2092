"""Helpers for building small test tables and comparing results."""

import json
import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from flocklens.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def sample_dir(name: str) -> str:
    """Return the directory of a sample dataset, such as sf0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(text: str) -> datetime:
    """Parse a string such as '04-01' or '04-01 05:30' as a datetime in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    fields = [field.split() for field in TABLE_SCHEMAS[name].split(",")]
    columns = zip(*rows, strict=True) if rows else [()] * len(fields)
    return pa.table(
        {
            column: pa.array(values, _ARROW_TYPES[data_type])
            for (column, data_type), values in zip(fields, columns, strict=True)
        }
    )


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.pop(name, [])), data_dir / f"{name}.parquet"
        )
    assert not tables, f"unknown tables {list(tables)}"
    return str(data_dir)


class Answers(list):
    """Build rows for the responses table.

    Scan n runs at 03:00 on April n. By default, ingestion timestamps follow insertion order.
    """

    def add(
        self, scan_id, method, key, body, offset=0, kind=None, landed=None
    ) -> tuple:
        payload = body if body is None or isinstance(body, str) else json.dumps(body)
        run_time = at("03-31 03:00") + timedelta(days=scan_id)
        landed = landed or at("04-20") + timedelta(minutes=len(self))
        self.append(
            (
                len(self) + 1,
                scan_id,
                method,
                key,
                kind,
                offset,
                run_time,
                landed,
                payload,
            )
        )
        return self[-1]

    def members(
        self, scan_id, group_id, users, count=None, offset=0, last_offset=None
    ) -> tuple:
        count = len(set(users)) if count is None else count
        body = {"users": users, "count": count, "last_offset": last_offset or offset}
        return self.add(scan_id, "members", group_id, body, offset)

    def wall(self, scan_id, wall_id, items, offset=0) -> tuple:
        return self.add(
            scan_id, "wall", wall_id, {"count": len(items), "items": items}, offset
        )

    def reactions(self, scan_id, wall_id, kind, pages, offset=0) -> tuple:
        cursor = {"non_finished_post": -1, "non_finished_offset": -1}
        return self.add(scan_id, "reactions", wall_id, [*pages, cursor], offset, kind)


def item(post_id: int, posted_at: str, likes: int = 0, **fields) -> dict:
    """Build a wall post payload, interpreting ``posted_at`` as UTC."""
    epoch_seconds = int(at(posted_at).replace(tzinfo=UTC).timestamp())
    return {"id": post_id, "date": epoch_seconds, "likes": {"count": likes}, **fields}


def page(
    post_id: int, actor_ids: list[int], count: int | None = None, offset: int = 0
) -> dict:
    """Build one page of a paginated reaction list."""
    count = len(actor_ids) if count is None else count
    return {"post_id": post_id, "offset": offset, "count": count, "items": actor_ids}


def make_subscription_entry(user_id: int, **sections: list[int]) -> dict:
    """Build a user's subscriptions response entry with the given ``groups`` and ``users``."""
    payloads = {
        name: {"count": len(ids), "items": ids} for name, ids in sections.items()
    }
    return {"user_id": user_id, **payloads}


def _row_sort_key(row: tuple) -> list:
    return [(v is None, float(f"{v:.9g}") if isinstance(v, float) else v) for v in row]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls last, selecting only ``columns`` if given."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values, strict=True), key=_row_sort_key)


def run_sql(query: str, data_dir: str, **extra_views: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any extra named DataFrames."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        for name, df in extra_views.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for left, right in zip(rows(actual), rows(expected), strict=False):
        assert all(map(_values_match, left, right)), f"found {left}, expected {right}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def group_into_sets(pairs) -> dict:
    """Group (key, value) pairs into a set of values per key."""
    values_by_key = {}
    for key, value in pairs:
        values_by_key.setdefault(key, set()).add(value)
    return values_by_key
