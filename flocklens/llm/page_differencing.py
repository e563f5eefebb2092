"""Extract a page's main text by removing the lines it shares with neighbouring pages.

Pages with neighbouring paths on the same host share a template. Each page's lines are aligned with
those of the four nearest pages in path order, by longest common subsequence. Only line hashes are
sorted and compared, in small chunks of adjacent pages, so large hosts are spread across tasks.

Differencing cannot detect boilerplate that varies between pages, such as adverts and comments,
so lines that the markup identifies as boilerplate are dropped too.
"""

import zlib
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import annotate, normalize_text_column
from flocklens.llm.html_lines import Line, LineRole, extract_text_lines
from flocklens.llm.url_templates import extract_host, extract_path
from flocklens.operators.ordering import with_row_number
from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize

_NUM_NEIGHBOURS = 4
_PAGES_PER_CHUNK = 128


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Return ``page_id``, ``url``, main ``text`` and ``n_shared_lines`` (shared lines removed).

    A line is removed if it occurs in two neighbours, or in the only neighbour. Paragraphs in
    article markup must occur in all four, because articles quote each other. Pages on a host with
    identical lines are compared as one page, at the first of their paths. A neighbour containing
    all of a page's lines and more cannot distinguish content from template, so it does not vote.
    With ``use_markup`` disabled, only differencing is used.

    Null or empty ``html`` gives empty text, and long pages are never truncated. A page whose
    ``url`` has no host has no neighbours. Ties on path are broken by row hash. Duplicate rows are
    all returned but count as one page; null ids are preserved. Other columns are ignored, and
    empty input gives empty output.
    """
    pages = pages.select("page_id", "url", normalize_text_column("html").alias("html"))
    pages = pages.withColumn("page", F.xxhash64("page_id", "url", "html"))
    html, url = F.col("html"), F.col("url")

    schema = "lines array<int>, is_prose array<boolean>"
    outlines = annotate(
        pages, partial(_hash_page_lines, use_markup=use_markup), schema, [html]
    ).select(
        "page",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "lines",
        "is_prose",
    )
    outlines = outlines.filter("host <> '' AND size(lines) > 0").distinct()
    outlines = materialize(outlines.withColumn("outline", F.xxhash64("host", "lines")))
    deduplicated = outlines.groupBy("outline", "host", "lines").agg(
        F.min(F.struct("path", "page")).alias("first")
    )
    deduplicated = materialize(
        deduplicated.select("outline", "host", "lines", "first.*")
    )
    ordered = with_row_number(deduplicated, ["host", "path", "page"], "position").drop(
        "path", "page"
    )
    overlap, size = _NUM_NEIGHBOURS, _PAGES_PER_CHUNK
    chunk_ids = F.expr(
        f"sequence((position - {overlap}) div {size}, (position + {overlap}) div {size})"
    )
    by_chunk = ordered.withColumn("run", F.explode(chunk_ids)).groupBy("run")
    schema = "outline long, shared array<int>, unanimous array<int>"
    votes = materialize(by_chunk.applyInArrow(_diff_page_chunk, schema))
    page_votes = balanced_join(
        outlines.select("page", "outline", "is_prose"), votes, "outline"
    )
    shared_expr = (
        "array_union(filter(shared, line -> NOT is_prose[line]), unanimous) AS shared"
    )
    shared = materialize(page_votes.selectExpr("page", shared_expr))

    extracted = annotate(
        pages.join(shared, "page", "left"),
        partial(_remove_shared_lines, use_markup=use_markup),
        "text string, n_shared_lines long",
        [html, F.col("shared")],
    )
    return extracted.select("page_id", "url", "text", "n_shared_lines")


def longest_common_subsequence(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the indices in ``left`` of an LCS with ``right``, in linear space (Hirschberg)."""
    indices = np.flatnonzero(np.isin(left, right))
    if len(indices) < 2:
        return indices
    left, right = left[indices], right[np.isin(right, left)]
    head = _common_prefix_length(left, right)
    tail = _common_prefix_length(left[head:][::-1], right[head:][::-1])
    left = left[head : len(left) - tail]
    right = right[head : len(right) - tail]
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = lengths.argmax()
    before = head + longest_common_subsequence(left[:mid], right[:split])
    after = head + mid + longest_common_subsequence(left[mid:], right[split:])
    return indices[np.r_[:head, before, after, len(indices) - tail : len(indices)]]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    return int(np.append(left[: len(right)] != right[: len(left)], True).argmax())


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for line in left:
        row[1:] = np.maximum.accumulate(np.maximum(row[1:], row[:-1] + (right == line)))
    return row


def _candidate_lines(html: str, use_markup: bool) -> list[Line]:
    if use_markup:
        return [
            line for line in extract_text_lines(html) if line.role != LineRole.FURNITURE
        ]
    return [Line(line.text, LineRole.UNKNOWN) for line in extract_text_lines(html)]


def _hash_page_lines(column: pa.Array, use_markup: bool) -> tuple:
    pages = [_candidate_lines(html, use_markup) for html in column.to_pylist()]
    hashes = [
        [zlib.crc32(line.text.encode()) - 2**31 for line in lines] for lines in pages
    ]
    return hashes, [[line.role == LineRole.PROSE for line in lines] for lines in pages]


def _diff_page_chunk(run: pa.Table) -> pa.Table:
    """Find the shared lines of a chunk's pages. Rows from adjacent chunks are neighbours only."""
    pages = run.sort_by("position").to_pylist()
    rows = []
    for index, page in enumerate(pages):
        if page["position"] // _PAGES_PER_CHUNK != page["run"]:
            continue
        nearby = pages[max(0, index - _NUM_NEIGHBOURS) : index + _NUM_NEIGHBOURS + 1]
        nearby = [
            (abs(p["position"] - page["position"]), p["position"], p) for p in nearby
        ]
        same_host = [
            p["lines"] for _, _, p in sorted(nearby) if p["host"] == page["host"]
        ]
        neighbours = same_host[1 : 1 + _NUM_NEIGHBOURS]
        shared, unanimous = _find_shared_lines(page["lines"], neighbours)
        if shared:
            rows.append(
                {"outline": page["outline"], "shared": shared, "unanimous": unanimous}
            )
    indices_type = pa.list_(pa.int32())
    schema = pa.schema(
        [("outline", pa.int64()), ("shared", indices_type), ("unanimous", indices_type)]
    )
    return pa.Table.from_pylist(rows, schema)


def _find_shared_lines(
    lines: list[int], neighbours: list[list]
) -> tuple[list[int], list[int]]:
    """Return the line indices that meet the ordinary and the prose vote thresholds for removal."""
    votes = np.zeros(len(lines), int)
    n_voters = len(neighbours)
    line_set = set(lines)
    for neighbour in neighbours:
        if not line_set.isdisjoint(neighbour):
            common = longest_common_subsequence(np.array(lines), np.array(neighbour))
            if len(common) == len(lines):
                n_voters -= 1
            else:
                votes[common] += 1
    min_votes = 1 if n_voters == 1 else 2
    return (
        np.flatnonzero(votes >= min_votes).tolist(),
        np.flatnonzero(votes == _NUM_NEIGHBOURS).tolist(),
    )


def _remove_shared_lines(column: pa.Array, shared: pa.Array, use_markup: bool) -> tuple:
    removals = [set(indices or ()) for indices in shared.to_pylist()]
    texts = []
    for html, removed in zip(column.to_pylist(), removals, strict=True):
        lines = enumerate(_candidate_lines(html, use_markup))
        texts.append(
            " ".join(line.text for index, line in lines if index not in removed)
        )
    return texts, list(map(len, removals))
