"""Helpers for building small test corpora. All text is synthetic."""

from random import Random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "north": "ka ri to mu ne shi ya ko ta mi".split(),
    "south": "el ar os ción la de ñu que ba ió".split(),
    "east": "да не ро ст ви ка по ми ло же".split(),
}

# Null, empty, blank, no letters, mixed scripts, unusual whitespace, a huge word and a very long text.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "?! 123 --",
    "İstanbul ẞ 日本語 🎈🎈🎈 e\u0301 \x00 <|endoftext|>",
    "a\u00a0b \u2003 c\u0085d  \n\n e\x1cf 's it's  ",
    "z" * 20_000,
    " ".join(f"w{n * n % 9973}é" for n in range(40_000)),
]


def generate_text(seed: int, num_words: int, language: str = "north") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    rng, syllables = Random(seed), SYLLABLES[language]
    word_syllables = (
        rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame with optional extra string columns. IDs default to 0, 1, ..."""
    ids = range(len(texts)) if ids is None else ids
    columns = {"text": texts, **columns}
    arrays = {
        name: pa.array(list(values), pa.string()) for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(ids, pa.int64()), **arrays})
    )


def make_web_pages(spark, pages, ids=None):
    """Create a pages DataFrame from (url, html) pairs."""
    urls = [url for url, _ in pages]
    htmls = [html for _, html in pages]
    return documents(spark, urls, ids, html=htmls).toDF("page_id", "url", "html")


def collect_by_id(df) -> dict:
    """Collect the rows as dictionaries, keyed by the first column."""
    return {row[df.columns[0]]: row for row in df.toArrow().to_pylist()}


def read_sample_rows(data_dir: str, table: str) -> list[dict]:
    """Read a sample Parquet table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def query_duckdb(query: str, **tables) -> pa.Table:
    """Run a DuckDB query with each DataFrame registered under its keyword name."""
    with duckdb.connect() as connection:
        for name, df in tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(query).to_arrow_table()
