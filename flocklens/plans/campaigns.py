"""Reports on home group invitation campaigns, and recipient lists for the next campaign."""

from pyspark.sql import DataFrame, SparkSession

from flocklens import HOME_GROUP_ID
from flocklens.operators import campaigns
from flocklens.operators.audience import seed_members
from flocklens.sources.scratch import materialize, new_scratch_path
from flocklens.sources.tables import open_tables
from flocklens.sources.text import exclude_listed_users, write_id_list

FIRST_LIST = "wave_1"


def campaign_report(
    spark: SparkSession,
    data_dir: str,
    *,
    list_name: str = FIRST_LIST,
    home_group: int = HOME_GROUP_ID,
) -> DataFrame:
    """Report one list's conversion rate per source group, with that group's affinity rank.

    Counts log rows rather than distinct users and applies no attribution window; see
    ``campaign_comparison`` for the stricter metric.
    """
    tables = open_tables(spark, data_dir)
    inputs = tables["campaign_lists"], tables["group_growth"], tables["user_scores"]
    return campaigns.campaign_report(*inputs, list_name, home_group)


def campaign_comparison(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Compare all lists by the users who joined within two weeks of being contacted."""
    tables = open_tables(spark, data_dir)
    outcomes = campaigns.compute_send_outcomes(
        tables["campaign_lists"], tables["group_growth"], home_group
    )
    return campaigns.compare_campaigns(outcomes)


def conversion_by_score_decile(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Compute recipient conversion rates by decile of total affinity score."""
    tables = open_tables(spark, data_dir)
    inputs = tables["campaign_lists"], tables["user_scores"], tables["group_growth"]
    return campaigns.compute_conversion_by_score_decile(*inputs, home_group)


def campaign_last_touch(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Attribute each join event to the last list that contacted the user in the prior two weeks."""
    tables = open_tables(spark, data_dir)
    inputs = tables["campaign_lists"], tables["group_growth"]
    return campaigns.attribute_last_touch(*inputs, home_group)


def campaign_lift(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Compare each list's conversion rate with a control group of scored, uncontacted users."""
    tables = open_tables(spark, data_dir)
    inputs = tables["campaign_lists"], tables["user_scores"], tables["group_growth"]
    return campaigns.compute_campaign_lift(*inputs, home_group)


def campaign_retention(
    spark: SparkSession, data_dir: str, *, home_group: int = HOME_GROUP_ID
) -> DataFrame:
    """Compute retention of each list's converted users after one, two and four weeks."""
    tables = open_tables(spark, data_dir)
    outcomes = campaigns.compute_send_outcomes(
        tables["campaign_lists"], tables["group_growth"], home_group
    )
    return campaigns.compute_campaign_retention(
        outcomes, tables["group_growth"], home_group
    )


def next_campaign_lists(
    spark: SparkSession,
    data_dir: str,
    *,
    tiles: int = 10,
    home_group: int = HOME_GROUP_ID,
    excluded_ids: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Rank scored, uncontacted non-members and split them into equal-sized lists.

    Each tile is written as an id list, best prospects first, to its own directory under ``lists``.
    Users in the ``excluded_ids`` list are filtered out.
    """
    out_dir = out_dir or new_scratch_path(spark, "campaign")
    tables = open_tables(spark, data_dir)
    members = seed_members(tables["group_members"], home_group)
    inputs = (
        exclude_listed_users(tables["user_scores"], excluded_ids),
        members,
        tables["campaign_lists"],
    )
    prospects = materialize(campaigns.build_next_campaign_lists(*inputs, tiles))
    write_id_list(prospects, f"{out_dir}/lists", split_by=["tile"], order_by=["place"])
    return prospects
