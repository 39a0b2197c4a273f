import os

import pytest

from eventmart import Warehouse, build_session
from tests import awkward_data

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession in a time zone with DST to expose time-zone-dependent behavior."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "3g",
            "spark.buffer.pageSize": "1m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def shop_data():
    """Return the path to the medium-sized e-commerce dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the data sets")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return the path to a small dataset of edge-case IDs, timestamps and strings."""
    return awkward_data.write(
        tmp_path_factory.mktemp("odd"), awkward_data.tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Return the path to a dataset whose tables are all empty."""
    return awkward_data.write(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["shop_data", "odd_data", "empty_data"])
def any_data(request):
    return request.getfixturevalue(request.param)
