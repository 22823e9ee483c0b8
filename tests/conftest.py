"""Fixtures shared by all tests."""

from functools import partial

import pytest

from strongroom.sources.batch_tables import BatchTable
from tests.awkward import write_edge_case_source
from tests.support import create_local_session, write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return create_local_session(tmp_path_factory.mktemp("checkpoints"))


@pytest.fixture(scope="session")
def source(tmp_path_factory):
    """Return a source directory containing sample and edge-case rows."""
    return write_edge_case_source(tmp_path_factory.mktemp("source"))


@pytest.fixture
def inputs(tmp_path):
    """Return a function that writes rows by table name and returns the source directory."""
    return partial(write_inputs, tmp_path / "source")


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def apply_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes the n-th subsequent batch fail between write and commit."""

    def inject_failure(n):
        original_commit = BatchTable._commit
        call_counter = iter(range(1, 10_000))

        def commit_or_fail(table, batch):
            if next(call_counter) == n:
                raise InterruptedError("stopped by the test")
            original_commit(table, batch)

        monkeypatch.setattr(BatchTable, "_commit", commit_or_fail)

    return inject_failure
