"""Binary encoding of anchors (seed matches).

An anchor records that ``size`` words at ``position`` in a document match a source at
``source_position``. Duplicated text yields an anchor at every word, too many to store one per row,
so an anchor table packs them into a single binary column, ``anchors``.
"""

import numpy as np
import pyarrow as pa

from flocklens.llm.texts import split_at_offsets

ANCHORS_PER_ROW = 128
ANCHOR_DTYPE = np.dtype(
    [(name, "<i8") for name in ("doc_id", "source_id")]
    + [(name, "<i4") for name in ("source_position", "size", "position")]
)


def anchors_to_batch(anchors: np.ndarray) -> pa.RecordBatch:
    """Pack anchors into a record batch, with up to ``ANCHORS_PER_ROW`` per row."""
    return pa.record_batch(
        {"anchors": pack_records(anchors, np.arange(0, len(anchors), ANCHORS_PER_ROW))}
    )


def make_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from one array per field; fields after the first may be scalars."""
    records = np.empty(len(fields[0]), dtype)
    for name, field in zip(dtype.names, fields, strict=True):
        records[name] = field
    return records


def pack_records(records: np.ndarray, starts: np.ndarray) -> pa.Array:
    """Serialise records into binary values, starting a new value at each index in ``starts``."""
    return split_at_offsets(
        records.view(np.uint8), np.append(starts, len(records)) * records.itemsize
    )


def unpack_records(
    packed: pa.Array | pa.ChunkedArray, dtype: np.dtype = ANCHOR_DTYPE
) -> np.ndarray:
    """Deserialise packed binary values into a single structured array."""
    return np.frombuffer(b"".join(packed.to_numpy(zero_copy_only=False)), dtype)


def group_start_mask(records: np.ndarray, *keys: str) -> np.ndarray:
    """Flag the first record and each record that differs from the previous one in any key."""
    is_start = np.ones(len(records), bool)
    is_start[1:] = np.any(
        [records[key][1:] != records[key][:-1] for key in keys], axis=0
    )
    return is_start
