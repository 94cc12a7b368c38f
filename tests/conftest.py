import os
from pathlib import Path

import pytest

from stratavec.operators import joins
from stratavec.session import build_session
from tests.odd_tables import make_edge_case_rows
from tests.plain import ReferenceGraph
from tests.support import NO_BROADCAST, override_spark_conf, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--scale",
        default="sf0.01",
        help="the folder in TEST_DATA_DIR on which whole jobs are tested",
    )
    parser.addoption(
        "--no-broadcast",
        action="store_true",
        help="run every test on the plans that large data gets",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory, pytestconfig):
    base_dir = tmp_path_factory.mktemp("spark")
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "8g",
        "spark.driver.maxResultSize": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session(
        "local[4]",
        conf | (NO_BROADCAST if pytestconfig.getoption("--no-broadcast") else {}),
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir(pytestconfig):
    """Directory of sample tables at the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.getoption("--scale"))


@pytest.fixture(scope="session")
def sample(data_dir):
    """Pure-Python reference graph built from the sample tables."""
    return ReferenceGraph.from_tables(data_dir)


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Directory of small tables containing edge-case rows."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def odd(odd_dir):
    return ReferenceGraph.from_tables(odd_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Force large-scale query plans on small inputs: disable broadcast joins and treat keys with five rows as hot."""
    monkeypatch.setattr(joins, "LANE_ROWS", 4)
    monkeypatch.setattr(joins, "SAMPLE_SHARE", 1.0)
    with override_spark_conf(spark, NO_BROADCAST):
        yield
