"""Group recommendations from association rules: users who follow A also follow B.

A candidate's score is its highest rule score across the user's groups. Rules with an empty
antecedent apply to all users and provide a popularity fallback for those with few matching rules.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flocklens.operators.ordering import get_top_n, with_row_number
from flocklens.operators.overlap import compute_group_overlap
from flocklens.operators.parts import repartition_by_row_count
from flocklens.operators.skew import balanced_join
from flocklens.sources.scratch import materialize

# A single shared subscriber is treated as noise.
_MIN_SUPPORT = 2
# Pseudo-count added to the antecedent's subscriber count to shrink the scores of very small groups.
_SHRINKAGE = 10
_RULES_PER_PAGE = 64
_PAGES_PER_TASK = 250_000


def hold_out(links: DataFrame, min_groups: int = 3) -> DataFrame:
    """Deduplicate links and flag one as ``is_hidden`` per user with at least ``min_groups``."""
    numbered = with_row_number(
        links.distinct(), ["group_id"], "position", ["user_id"], size="m"
    )
    is_hidden = f"m >= {min_groups:d} AND position - 1 = pmod(user_id, m) AS is_hidden"
    return numbered.selectExpr("user_id", "group_id", is_hidden)


def learn_rules(links: DataFrame) -> DataFrame:
    """Mine association rules from ``given`` to ``group_id``, each with a ``score`` and ``rank``.

    ``given`` is the antecedent: an array of one group, or empty for popularity rules. ``rules`` is
    the rule count for that antecedent. ``links`` must be deduplicated. All shared subscribers are
    counted and all rules with minimum support are kept, so two users with the same m groups
    produce m(m - 1) rules.
    """
    both_directions = (
        "stack(2, group_a, size_a, group_b, group_b, size_b, group_a) AS (a, size, b)"
    )
    associations = (
        compute_group_overlap(links, _MIN_SUPPORT)
        .selectExpr("shared", both_directions)
        .selectExpr(
            "array(a) AS given",
            "b AS group_id",
            f"shared / (size + {_SHRINKAGE}) AS score",
        )
    )
    link_share = F.try_divide("count", links.select(F.count("*")).scalar())
    popularity = (
        links.groupBy("group_id")
        .count()
        .select(_empty_id_array(), "group_id", link_share)
    )
    rules = associations.union(popularity)
    order_by = [F.desc("score"), "group_id"]
    return materialize(
        with_row_number(rules, order_by, "rank", ["given"], size="rules")
    )


def _empty_id_array() -> Column:
    return F.array().cast("array<bigint>")


def recommend(links: DataFrame, rules: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` groups that each user does not follow, with their rank in ``place``.

    For a user with m groups, only the top m + n rules per group are read. The result is still
    exact: at least n of those rules point to groups the user does not follow, and they outrank all
    later rules. Rules are paginated to avoid joining a popular group's full rule list to all of
    its followers, and each rule is read only once even for a user in every group. Most users need
    only the first pages.
    """
    depths = materialize(
        links.groupBy("user_id").agg((F.count("*") + n).alias("depth"))
    )
    antecedents = materialize(balanced_join(links, depths, "user_id")).selectExpr(
        "user_id", "depth", "array(group_id) AS given"
    )
    rule = F.struct((-F.col("score")).alias("cost"), "group_id")
    first_pages = materialize(
        rules.filter(F.col("rank") <= _RULES_PER_PAGE)
        .groupBy("given", "rules")
        .agg(F.sort_array(F.collect_list(rule)).alias("page"))
        .select("given", "rules", "page.cost", "page.group_id")
    )
    antecedents = antecedents.union(depths.withColumn("given", _empty_id_array()))
    is_multi_page = F.col("depth") > _RULES_PER_PAGE
    recs = _recommend_from_first_pages(
        antecedents.filter(~is_multi_page), first_pages, n
    )
    if depths.filter(is_multi_page).isEmpty():
        return recs
    rule_counts = first_pages.select("given", "rules")
    return recs.unionByName(
        _recommend_from_all_pages(
            antecedents.filter(is_multi_page), rules, rule_counts, n
        )
    )


def _recommend_from_first_pages(
    antecedents: DataFrame, first_pages: DataFrame, n: int
) -> DataFrame:
    """Collect and rank each user's first pages in one row to avoid shuffling individual rules."""
    slice_exprs = (
        f"coalesce(slice({c}, 1, int(depth)), array()) AS {c}"
        for c in ("cost", "group_id")
    )
    candidates = balanced_join(antecedents, first_pages, "given", "left").selectExpr(
        "user_id", "given", *slice_exprs
    )
    ranked = "sort_array(arrays_zip(flatten(pages.cost), flatten(pages.group_id)))"
    top_new_groups = f"slice(array_except(ranked.group_id, followed), 1, {n:d})"
    best_rule = """coalesce(
        element_at(ranked, int(array_position(ranked.group_id, group_id))),
        filter(ranked, rule -> rule.group_id IS NULL)[0]
    )"""
    return (
        repartition_by_row_count(
            candidates, antecedents.count(), _PAGES_PER_TASK, "user_id"
        )
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("given", "cost", "group_id")).alias("pages"))
        .selectExpr(
            "user_id",
            "array_compact(flatten(pages.given)) AS followed",
            f"cast({ranked} AS array<struct<cost:double,group_id:bigint>>) AS ranked",
        )
        .selectExpr(
            "user_id", "ranked", f"posexplode({top_new_groups}) AS (before, group_id)"
        )
        .selectExpr(
            "user_id", "group_id", f"-{best_rule}.cost AS score", "before + 1 AS place"
        )
    )


def _recommend_from_all_pages(
    antecedents: DataFrame, rules: DataFrame, rule_counts: DataFrame, n: int
) -> DataFrame:
    """Rank with one row per rule, so users with many groups are distributed across all tasks."""
    followed = antecedents.select("user_id", F.explode("given").alias("group_id"))
    page_numbers = (
        f"explode(sequence(0, (least(depth, rules) - 1) div {_RULES_PER_PAGE}))"
    )
    required_pages = materialize(
        balanced_join(antecedents, rule_counts, "given")
    ).withColumn("page", F.expr(page_numbers))
    paged_rules = rules.drop("rules").withColumn(
        "page", F.expr(f"(rank - 1) div {_RULES_PER_PAGE}")
    )
    candidates = (
        balanced_join(required_pages, paged_rules, ["given", "page"])
        .filter("rank <= depth")
        .groupBy("user_id", "group_id")
        .agg(F.max("score").alias("score"))
        .join(followed, ["user_id", "group_id"], "left_anti")
    )
    return get_top_n(candidates, n, [F.desc("score"), "group_id"], ["user_id"])


def hit_rate(recs: DataFrame, holdout: DataFrame) -> float | None:
    """Return the fraction of held-out links that were recommended, or None for an empty holdout."""
    joined = holdout.join(recs, ["user_id", "group_id"], "left")
    return joined.select(F.avg(F.expr("double(place IS NOT NULL)"))).first()[0]
