import os
from pathlib import Path

import pytest

from tests import odd_rows
from tests.support import InputTables
from tests.work import PlanMetrics
from wordatlas.plans import joins
from wordatlas.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
            # A half-hour UTC offset and DST expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_dir, tmp_path_factory) -> InputTables:
    """Return the sf0.01 input tables with handcrafted edge-case rows added."""
    tables_dir = tmp_path_factory.mktemp("tables")
    odd_rows.write_tables(data_dir / "sf0.01", tables_dir)
    return InputTables(tables_dir)


@pytest.fixture
def no_broadcasts(monkeypatch):
    """Disable lookup broadcasts and lower the thresholds for treating join keys as skewed."""
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_LANE", 20)
    monkeypatch.setattr(joins, "ROWS_PER_CHUNK", 3)


@pytest.fixture
def work(spark, monkeypatch) -> PlanMetrics:
    """Record every checkpointed DataFrame so tests can inspect its plan metrics."""
    metrics = PlanMetrics()
    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        metrics.frames.append(df)
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return metrics
