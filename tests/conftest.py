import os

import pytest

from blotter.session import build_session
from blotter.workspace import Workspace
from tests import factories, odd_tables


def get_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            # Use a large UTC offset to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Honolulu",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(settings):
    """Force cluster-scale query plans on small tables: many tasks and no automatic broadcast joins."""
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.files.maxPartitionBytes": "32k",
            "spark.sql.files.openCostInBytes": "1k",
        }
    )


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def small_data():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    return factories.write_tables(
        tmp_path_factory.mktemp("odd"), **odd_tables.build_edge_case_tables()
    )


@pytest.fixture(params=["medium_data", "odd_data"])
def any_data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    return factories.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def one_day_data(tmp_path_factory):
    """Write a dataset with one valid report and one all-null report in every table."""
    reports = [factories.report(), dict.fromkeys(factories.report())]
    return factories.write_tables(
        tmp_path_factory.mktemp("one_day"),
        staged_reports=factories.make_staged_rows(reports),
        weekly_updates=factories.make_update_rows(reports),
        feed_replies=factories.make_extract_rows(1, "2023-12-01", [reports]),
        export_lines=factories.export(1, reports),
    )
