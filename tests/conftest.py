import os
from pathlib import Path

import pytest

from scoreduel.session import session_builder
from scoreduel.sources.portfolio import Portfolio
from tests import portfolios


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry a failed task once to mimic task retries on a cluster.
    session = (
        session_builder().master("local[*,2]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory, sample_folder):
    return portfolios.write_edge_case_portfolio(
        sample_folder, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory, sample_folder):
    return portfolios.write_empty_portfolio(
        sample_folder, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(scope="session")
def sample(spark, sample_folder):
    return Portfolio(spark, sample_folder)


@pytest.fixture(scope="session")
def awkward(spark, awkward_folder):
    return Portfolio(spark, awkward_folder)
