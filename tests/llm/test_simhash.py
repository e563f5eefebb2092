from random import Random

import numpy as np
import pytest
import xxhash

from flocklens.llm import queries
from flocklens.llm.simhash import drop_near_duplicates, near_duplicate_groups
from flocklens.llm.vantage_tree import Metric, find_close_pairs, hamming_links
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, read_sample_rows
from tests.support import rows, sample_dir


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_close_pairs(values, radius):
    points = np.array(values, np.uint64)
    within_radius = np.bitwise_count(points[:, None] ^ points) <= radius
    return set(map(tuple, np.argwhere(np.triu(within_radius, 1)).tolist()))


def reference_component_labels(num_nodes, edges):
    labels = list(range(num_nodes))
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def make_clustered_points():
    """Generate chains of nearby points, a dense cluster and a cluster sharing its upper 32 bits."""
    rng, points = Random(3), set()

    def flip_bits(point, num_flips, bits=64):
        return point ^ sum(1 << bit for bit in rng.sample(range(bits), num_flips))

    for _ in range(700):
        point = rng.getrandbits(64)
        points.update(point := flip_bits(point, rng.randint(1, 5)) for _ in range(4))
    points.update(flip_bits(point, rng.randint(0, 4)) for _ in range(700))
    points.update(flip_bits(2**63, 4, bits=32) for _ in range(700))
    return sorted(points)


def test_single_tree_close_pairs_match_brute_force():
    points = make_clustered_points()
    batches = find_close_pairs(np.array(points, np.uint64), [Metric(2**64 - 1, 3)], 3)
    pairs = {
        pair for left, right in batches for pair in zip(left.tolist(), right.tolist())
    }
    assert pairs == brute_force_close_pairs(points, 3)


@pytest.mark.parametrize(
    "radius, shard_size", [(3, 150), (3, 10_000), (4, 400), (1, 150)]
)
def test_overlapping_shards_preserve_connected_components(frame, radius, shard_size):
    points = make_clustered_points()
    point_index = {(p + 2**63) % 2**64 - 2**63: n for n, p in enumerate(points)}
    edges = rows(
        hamming_links(
            frame("fingerprint", [(p,) for p in point_index]), radius, shard_size
        )
    )
    actual = reference_component_labels(
        len(points), [(point_index[a], point_index[b]) for a, b in edges]
    )
    assert actual == reference_component_labels(
        len(points), brute_force_close_pairs(points, radius)
    )


def test_groups_match_brute_force_on_edge_cases_and_near_duplicates(spark, as_if_large):
    near_duplicates = [
        f"{generate_text(1, 1500)} {generate_text(n, n)}" for n in range(25)
    ]
    texts = [*EDGE_CASE_TEXTS, "a b", "A\tB", "a b c d", *near_duplicates]
    fingerprints = [fingerprint(text) for text in texts]
    groups = rows(
        near_duplicate_groups(documents(spark, texts, fingerprint=texts, rank=texts))
    )
    assert [signed_hash % 2**64 for _, signed_hash, _ in groups] == fingerprints
    expected = reference_component_labels(
        len(texts), brute_force_close_pairs(fingerprints, 3)
    )
    assert [component for *_, component in groups] == expected
    assert len(set(expected)) < len(set(fingerprints))


def test_groups_match_brute_force_on_sample_documents(spark):
    data_dir = sample_dir("sf0.001")
    docs = sorted(
        (doc["doc_id"], doc["text"]) for doc in read_sample_rows(data_dir, "documents")
    )
    fingerprints = [fingerprint(text) for _, text in docs]
    labels = reference_component_labels(
        len(docs), brute_force_close_pairs(fingerprints, 3)
    )
    assert rows(queries.near_duplicates(spark, data_dir)) == [
        (doc_id, f"{fingerprints[n]:016x}", docs[labels[n]][0])
        for n, (doc_id, _) in enumerate(docs)
    ]


def test_deduplication_keeps_one_row_per_group_with_duplicate_and_null_ids(spark):
    texts = ["x y z", "X Y Z", "x y z", "q", "q", "lone", None, ""]
    ids = [7, 5, None, 1, 1, None, 9, 8]
    docs = documents(spark, texts, ids, rank="abcddefg", row="abcddefg")
    expected = [
        (1, "q", "d", "d"),
        (5, "X Y Z", "b", "b"),
        (8, "", "g", "g"),
        (None, "lone", "e", "e"),
    ]
    assert rows(drop_near_duplicates(docs)) == expected
    assert near_duplicate_groups(docs).count() == len(texts)
    assert drop_near_duplicates(documents(spark, [])).isEmpty()
