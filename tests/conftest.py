from functools import partial
from itertools import count

import pytest
from pyspark.sql import DataFrameWriter

from runloom.session import (
    BLOCK_ROWS,
    SMALL_INPUT_BYTES,
    build_session,
    changed_settings,
)
from runloom.sources.store import Store
from tests.odd_tables import generate_edge_case_tables
from tests.support import data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "3g",
            # Test jobs are too short to benefit from full JIT optimization, so use only the fast C1 compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m -XX:+UseSerialGC",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Return a context manager factory that temporarily overrides session settings."""
    return partial(changed_settings, spark)


@pytest.fixture
def tiny_blocks(settings):
    """Treat every input as large and every group of a few dozen rows as skewed."""
    with settings({SMALL_INPUT_BYTES: "0", BLOCK_ROWS: "40"}):
        yield


@pytest.fixture
def eight_tasks(settings):
    """Use enough shuffle partitions to observe how work is distributed across tasks."""
    with settings({"spark.sql.shuffle.partitions": "8"}):
        yield


@pytest.fixture
def frames_written(monkeypatch):
    """Capture every DataFrame written to files, including intermediate tables."""
    frames = []
    original_init = DataFrameWriter.__init__
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: frames.append(df) or original_init(writer, df),
    )
    return frames


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes rows as input tables and returns their directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"tables-{next(counter)}", **rows)


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(params=["odd", "sf0.1"])
def odd_and_large_folder(request):
    return (
        request.getfixturevalue("odd_folder")
        if request.param == "odd"
        else data_dir(request.param)
    )


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "output"))
