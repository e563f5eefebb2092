"""A cheap bigram prefilter for short match chains that cannot be part of a duplicate passage.

Most chains are common phrases that two texts share by chance, and their number per word grows with
the corpus. An edit changes at most two word bigrams, so a passage shares most of its bigrams with
its source. A one-byte hash per word (the ``letters`` column) is enough to count them: collisions
can only overestimate the overlap, so there are no false negatives.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.llm.batches import annotate
from flocklens.operators.skew import balanced_join

_BLOCK_WORDS = 2048
_CHAIN_BYTES = 100
_LEAST_SHARE_BYTES = 32 << 20
_ROWS_PER_LOOKUP = 32


def screen_chains(
    chains: DataFrame,
    texts: DataFrame,
    min_words: int,
    min_identity: float,
    reach: int,
    share_bytes: int,
) -> Iterator[DataFrame]:
    """Add ``may_align`` to the rows of ``chain_matches`` whose ``span`` is at most ``min_words``.

    ``texts`` has ``doc_id`` and ``letters`` (one non-zero byte per word). Rows are yielded in
    chunks, each sized to shuffle at most roughly ``share_bytes`` of word hashes.
    """
    width = min_words + 2 * reach
    padded = texts.withColumn("letters", F.concat(F.lit(bytes(reach)), "letters"))
    last_block = F.expr(
        f"greatest(0, length(letters) - {reach + 1}) div {_BLOCK_WORDS}"
    )
    blocks = padded.withColumn(
        "block", F.explode(F.sequence(F.lit(0), last_block))
    ).selectExpr(
        "doc_id",
        "block",
        f"substring(letters, block * {_BLOCK_WORDS} + 1, {_BLOCK_WORDS + width})",
    )

    def extract_window(prefix: str) -> Column:
        start = f"{prefix}position % {_BLOCK_WORDS} + 1"
        return F.expr(f"substring({prefix}letters, {start}, span + {2 * reach})")

    prefixes = "", "source_"
    keyed_chains = chains.withColumns(
        {
            f"{prefix}block": F.expr(f"{prefix}position div {_BLOCK_WORDS}")
            for prefix in prefixes
        }
    )
    source_key = ["source_id", "source_block"]
    prefilter = partial(_may_align, min_words=min_words, min_identity=min_identity)
    windows = [F.expr(f"rpad({prefix}letters, {width}, x'00')") for prefix in prefixes]
    shuffle_bytes = chains.count() * (2 * reach + _CHAIN_BYTES)
    n_chunks = shuffle_bytes // max(share_bytes, _LEAST_SHARE_BYTES) + 1
    for chunk_id in range(n_chunks):
        in_chunk = F.pmod(F.xxhash64("doc_id", "block"), F.lit(n_chunks)) == chunk_id
        joined = (
            balanced_join(
                keyed_chains.filter(in_chunk),
                blocks.toDF(*source_key, "source_letters"),
                source_key,
            )
            .withColumn("source_letters", extract_window("source_"))
            .join(
                blocks.toDF("doc_id", "block", "letters").filter(in_chunk),
                ["doc_id", "block"],
            )
            .withColumn("letters", extract_window(""))
        )
        yield annotate(joined, prefilter, "may_align boolean", windows).select(
            *chains.columns, "may_align"
        )


def _may_align(
    own: pa.Array, sources: pa.Array, min_words: int, min_identity: float
) -> tuple:
    """Check whether any span of at least ``min_words`` shares enough bigrams with the source."""
    is_shared = _shared_bigram_mask(_bigram_codes(own), _bigram_codes(sources))
    max_miss_rate = 4 * (1 - min_identity) / (1 + min_identity) + 1e-9
    is_candidate = is_shared.sum(axis=1) >= min_words * (1 - max_miss_rate) - 1
    prefix_sums = np.cumsum(
        np.pad(is_shared[is_candidate] - (1 - max_miss_rate), [(0, 0), (1, 0)]), axis=1
    )
    end_sums = prefix_sums[:, min_words - 1 :]
    min_start_sums = np.minimum.accumulate(prefix_sums[:, : end_sums.shape[1]], axis=1)
    is_candidate[np.flatnonzero(is_candidate)] = (
        end_sums - min_start_sums >= -max_miss_rate
    ).any(axis=1)
    return (is_candidate,)


def _bigram_codes(windows: pa.Array) -> np.ndarray:
    """Encode each bigram of word hashes as a 16-bit integer, or 0 if either byte is padding."""
    hashes = np.frombuffer(b"".join(windows.to_numpy(False)), np.uint8).reshape(
        len(windows), -1
    )
    left, right = hashes[:, :-1], hashes[:, 1:]
    return (left.astype(np.uint16) << 8 | right) * (np.minimum(left, right) > 0)


def _shared_bigram_mask(own: np.ndarray, sources: np.ndarray) -> np.ndarray:
    is_shared = own > 0
    in_source = np.zeros(_ROWS_PER_LOOKUP << 16, bool)
    offsets = np.arange(len(own))[:, None] % _ROWS_PER_LOOKUP << 16
    for start in range(0, len(own), _ROWS_PER_LOOKUP):
        rows = slice(start, start + _ROWS_PER_LOOKUP)
        source_keys = sources[rows] + offsets[rows]
        in_source[source_keys] = True
        is_shared[rows] &= in_source.take(own[rows] + offsets[rows])
        in_source[source_keys] = False
    return is_shared
