"""Check that every job with an exact result matches its reference SQL."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from flocklens.cli import jobs
from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, run_sql, sample_dir


def _get_reference_sql(name):
    module = f"{jobs()[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


JOBS_WITH_SQL = [name for name in jobs() if _get_reference_sql(name)]


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_cases_without_broadcasts_in_non_utc_timezone(
    spark, odd_dir, as_if_large, configure, name
):
    configure({"spark.sql.session.timeZone": "America/New_York"})
    result = jobs()[name](spark, odd_dir)
    assert_same_rows(result, run_sql(_get_reference_sql(name), odd_dir))
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not any(op in plan for op in ("Cartesian", "NestedLoop", "Python"))


@pytest.mark.parametrize(
    "name",
    [
        "campaign_report",
        "refresh_members",
        "refresh_walls",
        "score_users",
        "publication_calendar",
    ],
)
def test_matches_sql_on_sample_tables(spark, name):
    data_dir = sample_dir("sf0.01")
    assert_same_rows(
        jobs()[name](spark, data_dir), run_sql(_get_reference_sql(name), data_dir)
    )
