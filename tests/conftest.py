import pyarrow as pa
import pytest

from flocklens.schemas import TABLE_SCHEMAS
from flocklens.session import get_spark
from tests.support import make_arrow_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = get_spark("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Return a factory for DataFrames with the declared schema of a stored table."""
    return lambda name, rows: spark.createDataFrame(
        make_arrow_table(name, rows), TABLE_SCHEMAS[name]
    )


@pytest.fixture
def frame(spark):
    """Makes a DataFrame of bigint columns, named as in 'group_id user_id'."""

    def make_dataframe(names, rows):
        columns = zip(*rows, strict=True) if rows else [()] * len(names.split())
        arrays = [pa.array(values, pa.int64()) for values in columns]
        return spark.createDataFrame(pa.table(arrays, names=names.split())).coalesce(2)

    return make_dataframe


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Disable automatic broadcast joins so tests use the same join strategies as large tables."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
