import json
from collections import Counter, defaultdict
from itertools import combinations, count, pairwise
from random import Random

import numpy as np
import pytest

from flocklens.operators import communities, graph, skew
from flocklens.plans import network
from flocklens.plans.common_sql import LINKS
from tests.support import rows, run_sql, sample_dir, group_into_sets, write_tables


def reference_connected_components(edges) -> dict:
    """Map each node to the smallest node in its component using breadth-first search."""
    edges = list(edges)
    neighbours = group_into_sets([*edges, *(edge[::-1] for edge in edges)])
    labels = {}
    for start in sorted(neighbours):
        frontier = {start} - labels.keys()
        while frontier:
            labels |= dict.fromkeys(frontier, start)
            frontier = {
                other for node in frontier for other in neighbours[node]
            } - labels.keys()
    return labels


def test_find_roots_resolves_deep_chains_and_returns_null_for_cycles(frame):
    chain = [(n + 1, n) for n in range(300)]
    cyclic = [(500, 500), (601, 602), (602, 603), (603, 601), (604, 601)]
    assert rows(graph.find_roots(frame("node parent", chain + cyclic))) == [
        *((node, 0, node) for node, _ in chain),
        *((node, None, None) for node, _ in cyclic),
    ]


def test_connected_components_on_chain_star_and_random_edges(frame):
    rng = Random(1)
    edges = [
        *pairwise(range(400)),
        *((n, 1000) for n in range(1001, 1200)),
        (5000, 5000),
    ]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    labels = rows(graph.find_connected_components(frame("a b", edges + edges[:20])))
    min_node = {
        label: min(nodes)
        for label, nodes in group_into_sets(r[::-1] for r in labels).items()
    }
    assert [(node, min_node[label]) for node, label in labels] == sorted(
        reference_connected_components(edges).items()
    )


def test_nearest_sources_have_no_depth_limit_and_break_ties_by_lowest_id(frame):
    edges = [
        (10, 2),
        (10, 1),
        (1, 2),
        (3, 99),
        *((n + 1, n) for n in range(10, 30)),
        (20, 30),
    ]
    nearest_df = graph.find_nearest_sources(
        frame("a b", edges), frame("id", [(1,), (2,), (7,)])
    )
    chain_rows = [(node, node - 9, 1) for node in range(10, 31)]
    assert rows(nearest_df) == [(1, 0, 1), (2, 0, 2), (7, 0, 7), *chain_rows]


def test_influence_is_within_one_percent_of_exact_pagerank(spark, tmp_path):
    rng = Random(2)
    edges = [(rng.randrange(100), int(200 * rng.random() ** 4)) for _ in range(400)]
    edges += [*pairwise([0, 300, 301, 300]), *pairwise([1, 302, 303, 304, 302]), (9, 9)]
    data_dir = write_tables(
        tmp_path, subscriptions=[(a, 0, b) for a, b in edges] + [(1, 1, 999)]
    )
    follows = group_into_sets((a, b) for a, b in edges if a != b)
    users = sorted(follows.keys() | set().union(*follows.values()))
    adjacency = np.array(
        [[v in follows.get(u, users) for u in users] for v in users], float
    )
    coefficients = np.eye(len(users)) - 0.85 * adjacency / adjacency.sum(0)
    actual = rows(network.compute_follower_influence(spark, data_dir))
    assert [r[:2] for r in actual] == [
        (u, sum(u in f for f in follows.values())) for u in users
    ]
    exact = np.linalg.solve(coefficients, np.full(len(users), 0.15))
    assert [r[2] for r in actual] == pytest.approx(exact, rel=0.01)


def test_random_walk_is_within_one_percent_even_for_distant_groups(spark, tmp_path):
    rng = Random(3)
    links = {(rng.randrange(30), rng.randrange(2, 12)) for _ in range(90)}
    links |= {(100 + n, 11 + n + step) for n in range(3) for step in (0, 1)} | {
        (200, 50)
    }
    data_dir = write_tables(
        tmp_path,
        subscriptions=[(u, 1, g) for u, g in [*links, *links, (200, 1), (0, 1)]],
        group_members=[(1, 0), (1, 1), (1, 1), (1, 777)],
    )
    users, groups = (sorted(set(ids)) for ids in zip(*links, strict=True))
    adjacency = np.array([[(u, g) in links for u in users] for g in groups], float)
    to_groups = adjacency / adjacency.sum(0)
    to_users = adjacency.T / adjacency.sum(1)
    restart_probs = to_groups @ np.isin(users, [0, 1]) / 2
    exact = np.linalg.solve(
        np.eye(len(groups)) - to_groups @ to_users / 2, restart_probs / 2
    )
    actual = rows(network.rank_groups_by_random_walk(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        zip(groups, adjacency.sum(1), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(exact, rel=0.01, abs=1e-12)


def test_graph_iterations_do_not_broadcast_unbounded_tables(frame, monkeypatch):
    plans, materialize = [], graph.materialize

    def materialize_spy(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(skew, "_LOOP_BROADCAST_BYTES", 0, raising=False)
    for module in (communities, graph):
        monkeypatch.setattr(module, "materialize", materialize_spy)
    edges_df = materialize(frame("a b weight", [(1, 2, 1), (3, 4, 1)]))
    labels = materialize(graph.find_connected_components(edges_df.drop("weight")))
    assert communities.modularity(
        edges_df, labels.toDF("node", "community")
    ) == pytest.approx(0.5)
    assert sum("SortMergeJoin" in plan for plan in plans) == 3
    assert not any(
        "Broadcast" in plan for plan in plans if "ahead" in plan or "volume" in plan
    )


def write_dense_groups(path, seed):
    """Write 24 groups where a random third of the group pairs share 20 to 24 subscribers."""
    rng, user_ids = Random(seed), count(1)
    pairs = [pair for pair in combinations(range(1, 25), 2) if rng.random() < 1 / 3]
    shared = [
        (next(user_ids), pair) for pair in pairs for _ in range(rng.randint(20, 24))
    ]
    return write_tables(
        path, subscriptions=[(user, 1, g) for user, pair in shared for g in pair]
    )


@pytest.mark.parametrize("data", ["sf0.001", "sf0.01", 1, 2])
def test_communities_are_connected_converged_and_meet_modularity_baseline(
    spark, tmp_path, data
):
    data_dir = (
        sample_dir(data)
        if isinstance(data, str)
        else write_dense_groups(tmp_path, data)
    )
    edges_sql = f"""
        WITH {LINKS}, sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS n FROM links)
        SELECT a.group_id AS a, b.group_id AS b, count(*) / (a.n + b.n - count(*)) AS weight
        FROM sized a JOIN sized b ON a.user_id = b.user_id AND a.group_id <> b.group_id
        GROUP BY a.group_id, b.group_id, a.n, b.n HAVING count(*) >= 3 AND weight >= 0.05
    """
    weights = defaultdict(dict)
    for a, b, weight in rows(run_sql(edges_sql, data_dir)):
        weights[a][b] = weight

    def sum_votes(node, labels):
        totals = Counter()
        for neighbour, weight in weights[node].items():
            totals[labels[neighbour]] += weight
        return totals

    def modularity(labels):
        intra, degrees = 0, Counter()
        for node in weights:
            intra += sum_votes(node, labels)[labels[node]]
            degrees[labels[node]] += sum(weights[node].values())
        return intra / degrees.total() - sum(
            (d / degrees.total()) ** 2 for d in degrees.values()
        )

    actual = rows(
        network.find_group_communities(spark, data_dir, out_dir=str(tmp_path))
    )
    labels = {group: community for group, community, _ in actual}
    intra_edges = (
        (a, b if labels[a] == labels[b] else a) for a in weights for b in weights[a]
    )
    assert labels == reference_connected_components(intra_edges)
    assert {row[1:] for row in actual} == set(Counter(labels.values()).items())
    converged = [
        sum_votes(g, labels)[labels[g]] >= max(sum_votes(g, labels).values()) - 1e-9
        for g in labels
    ]
    assert np.mean(converged) >= 0.9
    baseline = reference_connected_components(
        (a, max(sorted(adj), key=adj.get)) for a, adj in weights.items()
    )
    assert modularity(labels) >= modularity(baseline) - 0.05
    metrics = json.loads((tmp_path / "quality.json").read_text())
    assert metrics["modularity"] == pytest.approx(modularity(labels))
