"""URL filtering with a per-host tree of path templates, using only DataFrame functions.

URLs are first counted by host and normalised path; the tree is built on those counts. Nodes are
never collected to the driver: each step aggregates counts by node and joins them back to the paths.

1. Numbers and long hexadecimal ids become ``{n}`` and ``{id}``, and rare segments become ``*``.
2. Sibling branches with statistically indistinguishable bad-page rates merge, with their subtrees.
3. A template's bad-page rate is smoothed towards that of its parent's remaining pages, which is
   smoothed towards the grandparent's remaining pages, and so on up to the host and global prior.
"""

import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
_COUNT_COLUMNS = ("urls", "labelled", "bad")
_NUM_BANDS = 5


class Rule(NamedTuple):
    """An allow or block rule for a ``path`` prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, or an empty string if there is none.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``.
    """
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the URL path, excluding the query string and fragment."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    is_bad: Column | None = None,
    max_purity: float = 0.8,
    **tree_options: float,
) -> DataFrame:
    """Classify each ``url`` by the longest matching rule, falling back to its path template.

    ``is_bad`` labels the pages; if it is null or omitted, the matching rule's verdict is the label.
    ``tree_options`` are passed to ``path_templates``. Returns ``page_id``, ``host``, ``path``,
    ``rule``, ``verdict``, ``template`` and ``purity``. A template is blocked if its ``purity``
    (smoothed bad-page rate) exceeds ``max_purity``.

    A URL that is null or has no ``://`` has an empty host and path. Path depth is unlimited. Ties
    in rule length go to the first rule. Every row is returned and counted, even with a null or
    duplicate id. Other columns are ignored, and empty input produces empty output.
    """
    urls = pages.select(
        "page_id",
        extract_host(F.col("url")).alias("host"),
        extract_path(F.col("url")).alias("path"),
        F.lit(is_bad).cast("boolean").alias("is_bad"),
    )
    rule, rule_verdict = _match_longest_rule(rules)
    urls = urls.withColumns(
        {
            "rule": rule,
            "ruled": rule_verdict,
            "segments": _normalize_path_segments(F.col("path")),
        }
    )
    urls = urls.withColumn("leaf", F.xxhash64("host", F.array_join("segments", "/")))
    label = F.coalesce("is_bad", F.col("ruled") == BLOCK)
    leaves = urls.groupBy("leaf", "host", "segments").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labelled"),
        F.count_if(label).alias("bad"),
    )
    templates = materialize(path_templates(materialize(leaves), **tree_options))
    template_verdict = F.when(F.col("purity") > max_purity, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("ruled", template_verdict).alias("verdict")
    scored = balanced_join(urls, templates, "leaf")
    return scored.select(
        "page_id", "host", "path", "rule", verdict, "template", "purity"
    )


def path_templates(
    leaves: DataFrame, min_support: int = 5, smoothing: float = 4.0, max_z: float = 2.0
) -> DataFrame:
    """Compute the ``template`` and ``purity`` of each ``leaf`` from materialised path counts.

    A segment becomes a wildcard if fewer than ``min_support`` of its host's URLs have it at that
    depth. ``smoothing`` is the pseudocount, in pages, given to the parent's estimate. Purity is
    divided into five equal-width bands; a branch merges with the siblings in its band, as ``*0``
    to ``*4``, if it is within ``max_z`` standard errors of their pooled rate.
    """
    num_labelled, num_bad = leaves.agg(F.sum("labelled"), F.sum("bad")).first()
    prior = ((num_bad or 0) + 1) / ((num_labelled or 0) + 2)

    def smooth_rate(node: Column, prior_rate: Column | float) -> Column:
        return (node["bad"] + smoothing * prior_rate) / (node["labelled"] + smoothing)

    def mask_rare(segment: Column, index: Column) -> Column:
        return F.when(F.col("sums")[index + 1]["urls"] < min_support, "*").otherwise(
            segment
        )

    def assign_band(_: Column, index: Column) -> Column:
        bad_rate = smooth_rate(
            F.col("sums")[index + 1], smooth_rate(F.col("sums")[index], prior)
        )
        return F.floor(_NUM_BANDS * bad_rate)

    def merge_siblings(segment: Column, index: Column) -> Column:
        node = F.col("nodes")[index + 1]
        pool = F.col("sums")[index + 1]
        pooled_rate = (pool["bad"] + 0.5) / (pool["labelled"] + 1)
        std_error = F.sqrt(node["labelled"] * pooled_rate * (1 - pooled_rate))
        is_similar = (
            F.abs(node["bad"] - node["labelled"] * pooled_rate) <= max_z * std_error
        )
        name = F.concat(F.lit("*"), F.col("bands")[index])
        return F.when(is_similar & (pool["urls"] > node["urls"]), name).otherwise(
            segment
        )

    def refine_estimate(estimate: Column, depth: Column) -> Column:
        node = F.col("sums")[depth]
        child = F.get("sums", depth + 1)
        residual = (
            (node[name] - F.zeroifnull(child[name])).alias(name)
            for name in _COUNT_COLUMNS
        )
        return smooth_rate(F.struct(*residual), estimate)

    counts = _with_prefix_counts(leaves, lambda depth: F.get("segments", depth - 1))
    leaves = materialize(
        counts.withColumn("segments", F.transform("segments", mask_rare))
    )
    counts = _with_prefix_counts(leaves, _prefix)
    band_columns = {
        "nodes": F.col("sums"),
        "bands": F.transform("segments", assign_band),
    }
    leaves = materialize(counts.withColumns(band_columns))
    counts = _with_prefix_counts(
        leaves, lambda d: F.struct(_prefix(d - 1), F.get("bands", d - 1))
    )
    leaves = materialize(
        counts.withColumn("segments", F.transform("segments", merge_siblings))
    )
    return _with_prefix_counts(leaves, _prefix).select(
        "leaf",
        F.concat(F.lit("/"), F.array_join("segments", "/")).alias("template"),
        F.aggregate(_depths(), F.lit(prior), refine_estimate).alias("purity"),
    )


def _match_longest_rule(rules: Sequence[Rule]) -> tuple[Column, Column]:
    """Return the name and verdict of the longest rule matching ``host`` and ``path``."""
    name = verdict = F.when(F.lit(False), "")
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        host_match = (F.col("host") == rule.host) | F.col("host").endswith(
            f".{rule.host}"
        )
        match = host_match & F.col("path").startswith(rule.path)
        name = name.when(match, rule.host + rule.path)
        verdict = verdict.when(match, rule.verdict)
    return name, verdict


def _normalize_path_segments(path: Column) -> Column:
    without_ids = F.regexp_replace(path, r"\b[0-9a-fA-F-]{16,}+\b", "{id}")
    return F.array_remove(
        F.split(F.regexp_replace(without_ids, "[0-9]+", "{n}"), "/"), ""
    )


def _depths() -> Column:
    return F.sequence(F.lit(0), F.size("segments"))


def _prefix(depth: Column) -> Column:
    return F.slice("segments", 1, F.greatest(depth, F.lit(0)))


def _with_prefix_counts(
    leaves: DataFrame, node_key: Callable[[Column], Column]
) -> DataFrame:
    """Add ``sums``: leaf counts aggregated by host and ``node_key`` at each depth from 0."""
    nodes = F.transform(
        _depths(), lambda depth: F.xxhash64("host", depth, node_key(depth))
    )
    exploded = leaves.select(
        "leaf", *_COUNT_COLUMNS, F.posexplode(nodes).alias("depth", "node")
    )
    totals = exploded.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )
    sums = (
        balanced_join(exploded.drop(*_COUNT_COLUMNS), totals, "node")
        .groupBy("leaf")
        .agg(
            F.array_sort(F.collect_list(F.struct("depth", *_COUNT_COLUMNS))).alias(
                "sums"
            )
        )
    )
    return leaves.drop("sums").join(sums, "leaf")
