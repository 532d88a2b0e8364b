import os
import sys
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from hexloom.queries.common import DataFolder
from hexloom.session import build_session
from tests.awkward_chain import build_edge_case_chain
from tests.builders import Tables
from tests.model import Model


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.driver.memory": "6g",
        # Tiny inputs need neither the optimising compiler nor large memory pages.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.buffer.pageSize": "1m",
        # Hadoop starts a process for every local file, and the tests write thousands. So no checksum files.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
        * (sys.platform == "linux"),
        "spark.sql.shuffle.partitions": "8",
        # Half an hour off UTC, so that any use of local days or hours shows.
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[dict], None]]:
    """Change session settings for one test."""
    original = {}

    def change(settings: dict) -> None:
        for name, value in settings.items():
            original.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield change
    for name, value in original.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def losses(spark, monkeypatch) -> list[str]:
    """Discard all shuffle output and cached blocks after every checkpoint and write, and list those steps."""
    context, steps = spark.sparkContext._jsc, []
    environment = context.sc().env()

    def then_lose(step: Callable) -> Callable:
        def run(*arguments):
            result = step(*arguments)
            steps.append(step.__name__)
            environment.mapOutputTracker().removeOutputsOnExecutor(
                environment.executorId()
            )
            for cached in context.getPersistentRDDs().keySet():
                environment.blockManager().master().removeRdd(cached, True)
            return result

        return run

    for owner, name in (type(spark.range(0)), "checkpoint"), (
        DataFrameWriter,
        "parquet",
    ):
        monkeypatch.setattr(owner, name, then_lose(getattr(owner, name)))
    return steps


@pytest.fixture
def schema(spark, tmp_path) -> str:
    """A new schema of the catalog."""
    name = f"decoded_{tmp_path.name}"
    spark.sql(f"CREATE SCHEMA {name} LOCATION '{tmp_path / 'schema'}'")
    return name


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return build_edge_case_chain().write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return Tables().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def awkward(spark, awkward_dir) -> DataFolder:
    return DataFolder(spark, awkward_dir)


@pytest.fixture(scope="session")
def awkward_model(awkward_dir) -> Model:
    return Model(awkward_dir)
