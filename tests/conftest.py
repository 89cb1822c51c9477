"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from moodmill.operators import lookup
from moodmill.session import get_session
from tests.handmade import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
        # Reduce the fixed overhead that dominates on tiny inputs: codegen and local checksum files.
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
        "spark.sql.streaming.checkpointFileManagerClass": (
            "org.apache.spark.sql.execution.streaming.checkpointing"
            ".FileSystemBasedCheckpointFileManager"
        ),
        "spark.sql.artifact.isolation.enabled": "false",
        # Hours and days must align to UTC even in a time zone with a fractional-hour offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("moodmill-tests", settings)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture
def oversized(monkeypatch):
    """Treat every lookup table as too large to inline or broadcast."""
    monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", 0)
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture(params=["inlined", "broadcast", "oversized"])
def any_table_size(request, monkeypatch):
    """Run a test once for each lookup strategy: inlined, broadcast and oversized."""
    if request.param == "broadcast":
        monkeypatch.setattr(lookup, "MAX_INLINE_WORDS", 0)
    elif request.param == "oversized":
        request.getfixturevalue("oversized")
