from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from ledgerloom.session import build_session
from tests.support import DataFolder, get_executed_plan, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    local_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.buffer.pageSize": "2m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.log.level": "ERROR",
    }
    session = build_session("local[*]", local_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request, data_root) -> str:
    """Parametrize over the sample dataset and a variant with extra nulls, duplicate rows and duplicate keys."""
    dataset_dir = data_root / request.param
    if request.param == "odd" and not dataset_dir.is_dir():
        pytest.skip("there is no copy with odd rows")
    return str(dataset_dir)


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def data(tmp_path, small_data) -> DataFolder:
    return DataFolder(tmp_path / "data", small_data)


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing, which would put small inputs in one task and hide partition boundary bugs."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the executed plan of every DataFrame written as Parquet."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(get_executed_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans
