from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import raise_error

from runloom.sources import store as store_module
from runloom.sources.arrow_ipc import to_arrow_uri
from runloom.sources.files import TemporaryFolder
from runloom.sources.scratch import materialize, scratch_scope
from runloom.sources.store import FILE_TYPES, UnknownVersion
from tests.support import assert_same_rows, collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "key string, value int")


@pytest.mark.parametrize("file_type", FILE_TYPES)
def test_round_trip_preserves_values(spark, store, file_type):
    rows = [
        ("", 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 1), []),
        (' é\n"\u2028😀 ', float("nan"), None, [None, "x"]),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "text string, number double, time timestamp_ntz, items array<string>"
    )
    assert_same_rows(store.publish("odd", df, file_type).collect(), rows)
    assert store.locations("odd")[0].endswith(f"odd.{file_type}")


def test_new_versions_do_not_modify_previous_versions(store, pairs):
    store.publish("data", pairs(("a", 1)))
    store.append("data", pairs(("b", 2)))
    store.publish("data", pairs(("c", 3)))
    keys_by_version = {
        label: collect_sorted(store.read("data", label), "key")
        for label in ("v1", "v2", "latest")
    }
    assert keys_by_version == {
        "v1": [("a",)],
        "v2": [("a",), ("b",)],
        "latest": [("c",)],
    }


def test_unknown_versions_and_unsafe_names_are_rejected(store, pairs):
    store.publish("data", pairs())
    for name, label in (("data", "v2"), ("data", "best"), ("other", "latest")):
        with pytest.raises(UnknownVersion):
            store.read(name, label)
    with pytest.raises(ValueError):
        store.publish("../data", pairs())


def test_failed_write_does_not_create_version(store, pairs):
    store.publish("data", pairs(("a", 1)))
    with pytest.raises(Exception, match="halfway"):
        store.publish(
            "data",
            pairs(("b", 2)).withColumn("value", raise_error("halfway").cast("int")),
        )
    assert store.latest_version("data") == 1 and collect_sorted(store.read("data")) == [
        ("a", 1)
    ]


def test_upsert_replaces_by_key_skips_replayed_batches_and_compacts(
    monkeypatch, store, pairs
):
    monkeypatch.setattr(store_module, "FOLD_PARTS", 2)
    store.upsert("data", pairs(("a", 1), ("b", 1), (None, 1)), ["key"], batch_id=0)
    store.upsert("data", pairs(("a", None), (None, 2)), ["key"], batch_id=1)
    store.upsert("data", pairs(("a", 99)), ["key"], batch_id=1)
    for batch_id, n_locations in ((2, 2), (3, 3), (4, 2)):
        store.upsert("data", pairs(("c", batch_id)), ["key"], batch_id)
        assert collect_sorted(store.read("data")) == [
            (None, 2),
            ("a", None),
            ("b", 1),
            ("c", batch_id),
        ]
        assert len(store.locations("data")) == n_locations and collect_sorted(
            store.last_change("data")
        ) == [("c", batch_id)]
    with pytest.raises(ValueError, match="lost its checkpoint"):
        store.upsert("data", pairs(), ["key"], batch_id=0)


def test_ipc_files_are_readable_without_spark_and_orphan_files_are_ignored(
    spark, store
):
    store.publish("data", spark.range(0, 5, 1, 1), "ipc")
    [file] = Path(store.locations("data")[0]).glob("*.arrow")
    assert pa.ipc.open_file(file).read_all()["id"].to_pylist() == list(range(5))
    file.with_name("part-of-a-failed-task.arrow").write_bytes(file.read_bytes())
    assert store.read("data").count() == 5


def test_ipc_path_without_scheme_resolves_to_default_filesystem(spark, tmp_path):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.cluster.link./results", tmp_path.as_uri())
    hadoop_conf.set("fs.defaultFS", "viewfs://cluster")
    try:
        assert to_arrow_uri(spark, "/results/a") == "viewfs://cluster/results/a"
    finally:
        hadoop_conf.set("fs.defaultFS", "file:///")


def test_append_moves_only_unmodified_tables_materialized_in_current_scope(
    spark, store, pairs
):
    published_df = store.publish("other", pairs(("a", 1)))
    outer_df = materialize(pairs(("b", 2)))
    with scratch_scope(spark):
        scoped_df = materialize(pairs(("c", 3), ("d", 4)))
        for df in (
            published_df,
            outer_df,
            scoped_df.filter("value = 3"),
            pairs(("e", 5)),
            scoped_df,
        ):
            store.append("pairs", df, move=True)
        assert not any(
            Path(file.removeprefix("file:")).exists() for file in scoped_df.inputFiles()
        )
    assert collect_sorted(store.read("pairs"), "value") == [
        (1,),
        (2,),
        (3,),
        (3,),
        (4,),
        (5,),
    ]
    assert collect_sorted(published_df.union(outer_df)) == [("a", 1), ("b", 2)]


def test_append_falls_back_to_write_when_table_cannot_be_moved(
    monkeypatch, spark, store, pairs
):
    store.save("lines", pairs(), "jsonl")
    with scratch_scope(spark):
        scoped_df = materialize(pairs(("a", 1)))
        store.append("lines", scoped_df, move=True)
        monkeypatch.setattr(TemporaryFolder, "try_rename", lambda *_: False)
        store.append("far", scoped_df, move=True)
    assert (
        collect_sorted(store.read("lines"))
        == collect_sorted(store.read("far"))
        == [("a", 1)]
    )
