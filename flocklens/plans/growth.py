"""Reports on group membership growth and churn."""

from pyspark.sql import DataFrame, SparkSession

from flocklens.operators import growth
from flocklens.sources.outputs import save
from flocklens.sources.scratch import new_scratch_path
from flocklens.sources.tables import open_tables


def daily_group_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily enters, exits and running size per group, including days with no events."""
    return growth.compute_daily_group_growth(
        open_tables(spark, data_dir)["group_growth"]
    )


def membership_spells(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write membership intervals to ``membership_spells`` for point-in-time queries."""
    out_dir = out_dir or new_scratch_path(spark, "spells")
    spells = growth.membership_spells(open_tables(spark, data_dir)["group_growth"])
    return save(spells, f"{out_dir}/membership_spells")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each group's weekly cohorts of new members."""
    return growth.compute_cohort_retention(open_tables(spark, data_dir)["group_growth"])


def group_migration(
    spark: SparkSession, data_dir: str, *, within_days: int = 7
) -> DataFrame:
    """Count the users who leave one group and join another within ``within_days`` days."""
    return growth.compute_group_migration(
        open_tables(spark, data_dir)["group_growth"], within_days
    )


def mass_exit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag spikes in a group's daily exits, which may indicate a purge or a bad scan."""
    return growth.detect_mass_exits(open_tables(spark, data_dir)["group_growth"])


def get_growth_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all batch and streaming enter/exit events with the user's current membership."""
    tables = open_tables(spark, data_dir)
    return growth.enrich_log_with_membership(
        tables["group_growth"], tables["group_members"]
    )
