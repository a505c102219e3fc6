import itertools
import os
from pathlib import Path

import pytest

from squallmark.session import build_session
from squallmark.sources.inputs import Inputs
from squallmark.sources.warehouse import Warehouse
from tests.awkward import generate_edge_case_tables
from tests.building import write_input_tables


@pytest.fixture(scope="session")
def spark():
    repo_root = str(Path(__file__).resolve().parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.environ.get("PYTHONPATH")])
    )
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Skip the optimizing JIT compiler: it costs more than it saves on many tiny queries.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
            ),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Far from both UTC and the business time zone, to expose session time zone dependencies.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )


def _sample_path(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_folder():
    return _sample_path("sf0.001")


@pytest.fixture(scope="session")
def larger_folder():
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_folder(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def given(spark, tmp_path):
    """Return a factory that builds ``Inputs`` from lists of rows. Omitted tables are empty."""
    counter = itertools.count()
    return lambda **tables: Inputs(
        spark, write_input_tables(tmp_path / f"in{next(counter)}", **tables)
    )


@pytest.fixture
def run(spark, given):
    """Return a function that runs a plan on the given rows and collects the result as dicts."""

    def run_plan(plan, **tables):
        return plan(spark, given(**tables).folder).toArrow().to_pylist()

    return run_plan


@pytest.fixture
def warehouse(spark):
    return Warehouse.scratch(spark)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def set_conf(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield set_conf
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_slices(configure):
    """Disable AQE partition coalescing, so small groups span partitions as large ones would."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
