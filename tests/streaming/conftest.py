from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from runloom.sources.store import Store
from runloom.sources.tables import SCHEMAS, read_table
from runloom.streaming.runner import follow_files, monitor_query


@pytest.fixture(autouse=True)
def two_state_partitions(settings):
    with settings({"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def feed(spark, tables, tmp_path, store):
    """Return a factory that sets up a streaming job with a file source for each named table.

    The factory returns a function that appends input rows and runs the job from its checkpoint.
    Rows passed positionally go to the first table.
    """

    def setup_job(table_names, build_writer, supervised=False):
        source_dirs = {name: tmp_path / f"inbox-{name}" for name in table_names.split()}
        for source_dir in source_dirs.values():
            source_dir.mkdir()
        streams = (
            follow_files(spark, str(source_dir), SCHEMAS[name])
            for name, source_dir in source_dirs.items()
        )
        writer = build_writer(*streams).trigger(availableNow=True)

        def append_and_run(*first_table_rows, **rows_by_table):
            for name, rows in {
                table_names.split()[0]: first_table_rows,
                **rows_by_table,
            }.items():
                if rows:
                    read_table(spark, tables(**{name: rows}), name).write.mode(
                        "append"
                    ).parquet(str(source_dirs[name]))
            query = writer.start()
            monitor_query(query, store) if supervised else query.awaitTermination()

        return append_and_run

    return setup_job


@pytest.fixture
def crashing_at(monkeypatch):
    """Return a context manager that injects a failure just before a table's commit and asserts the stream fails."""
    original_commit = Store._commit

    @contextmanager
    def expect_commit_failure(table):
        def failing_commit(store, name, manifest):
            if name == table:
                raise OSError("crash")
            original_commit(store, name, manifest)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="crash"
        ):
            patch.setattr(Store, "_commit", failing_commit)
            yield

    return expect_commit_failure


@pytest.fixture
def tables_read(monkeypatch):
    """Record the names of the datasets read from the store."""
    names, original_load = [], Store._load
    monkeypatch.setattr(
        Store,
        "_load",
        lambda store, name, manifest: names.append(name)
        or original_load(store, name, manifest),
    )
    return names


@pytest.fixture
def state_of(spark, store):
    """Return a state store reader for a job's last stateful operator, or the one `steps_before` operators upstream."""

    def read_state(job, steps_before=0):
        reader = spark.read.format("statestore").option("operatorId", steps_before)
        return reader.load(f"{store.root}/_checkpoints/{job}")

    return read_state
