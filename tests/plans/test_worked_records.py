"""Tests for the artifact, naming and training data jobs, with hand-computed expected results."""

from base64 import b64encode

import numpy as np

from runloom.plans import tracking, training
from tests.plans.test_worked_examples import make_numbered_rows, make_runs
from tests.support import collect_sorted


def test_artifact_ref_parsing(spark, tables):
    runs = make_runs(
        "any",
        a={"artifact": "artifact://art/p/my net:v007", "artifact_path": "ignored"},
        b={"artifact_path": "t/p/n:V1"},
        c={"artifact": "t/p/x/n:v1"},
        d={},
    )
    assert collect_sorted(
        tracking.artifact_ref_parsing(spark, tables(runs=runs)).drop("ref")
    ) == [
        ("a", True, "art", "p", "my net", 7, None),
        ("b", True, "t", "p", "n", None, "V1"),
        ("c", False, None, None, None, None, None),
    ]


def make_version_cycle(tables):
    """Write a lineage cycle in which runs x, y and z link versions 0 -> 1 -> 2 -> 0. Versions 0 and 1 are released."""
    events = [
        row
        for run_id, input_version, output_version in (
            ("x", 0, 1),
            ("y", 1, 2),
            ("z", 2, 0),
        )
        for row in (
            (run_id, "use", input_version, None),
            (run_id, "log", output_version, ["production"] * (output_version < 2)),
        )
    ]
    return tables(
        artifact_events=make_numbered_rows(
            "event_id", "run_id action version aliases", *events, artifact="a"
        )
    )


def test_artifact_upstream_lineage(spark, tables):
    expected = [
        (f"a:v{version}", f"a:v{(version - depth) % 3}", depth)
        for version in range(3)
        for depth in (1, 2)
    ]
    assert collect_sorted(
        tracking.artifact_upstream_lineage(spark, make_version_cycle(tables))
    ) == sorted(expected)


def test_release_lineage_graph(spark, tables):
    graph_df = tracking.release_lineage_graph(spark, make_version_cycle(tables))
    cycle_nodes = ["y", "a:v2", "z", "a:v0", "x"]
    assert collect_sorted(
        graph_df, "start_node", "direction", "distance", "via", "node"
    ) == [
        ("a:v1", direction, distance, *edge)
        for direction, path in (
            ("downstream", cycle_nodes),
            ("upstream", cycle_nodes[::-1]),
        )
        for distance, edge in enumerate(zip(["a:v1", *path], path), 1)
    ]


def test_dataset_version_publish(spark, tables):
    input_dir = tables(
        sample_lines=make_numbered_rows(
            "line_no", "path ideal", ("p", ""), ("p", None), ("q", None)
        )
    )
    versions = collect_sorted(tracking.dataset_version_publish(spark, input_dir))
    assert versions == [
        ("latest", "p", 2, 1, 1),
        ("v1", "p", 1, 2, 1),
        ("v1", "q", 1, 1, 0),
    ]


def test_parent_run_decoding(spark, tables):
    # These IDs are synthetic test data; two of them are malformed.
    raw_refs = {
        "a": b"Run:v1:b:p:t",
        "b": b"Run:v1:B",
        "c": b"Run:v1::p",
        "d": b"Run:v1:a:\xff",
    }
    runs = [
        {"run_id": run_id, "parent_ref": b64encode(raw_ref).decode()}
        for run_id, raw_ref in raw_refs.items()
    ]
    decoded = collect_sorted(
        tracking.parent_run_decoding(spark, tables(runs=[*runs, {"run_id": "e"}]))
    )
    assert decoded == [
        ("a", "b", "known"),
        ("b", "B", "unknown"),
        ("c", None, "malformed"),
        ("d", None, "malformed"),
    ]


def test_run_label_collisions(spark, tables):
    names = {
        "a": "My__Run",
        "b": "-my-é-run!",
        "c": "x" * 62 + "_y",
        "d": "x" * 62 + "_y",
        "e": None,
    }
    input_dir = tables(
        runs=[{"run_id": run_id, "name": name} for run_id, name in names.items()]
    )
    assert collect_sorted(tracking.run_label_collisions(spark, input_dir)) == [
        *((run_id, "my-run", 2, True) for run_id in "ab"),
        *((run_id, "x" * 62, 1, False) for run_id in "cd"),
    ]


def test_synthetic_labeled_vectors(spark, tables):
    all_rows, subset_rows = (
        collect_sorted(
            training.synthetic_labeled_vectors(
                spark, tables(images=[{"image_id": image_id} for image_id in ids])
            )
        )
        for ids in (range(60), (7, 3))
    )
    _, labels, sizes, features = zip(*all_rows)
    assert (
        subset_rows == [all_rows[3], all_rows[7]]
        and len(set(features)) == 60
        and set(labels) <= set(range(196))
    )
    assert {*sizes, *map(len, features)} == {784} and abs(
        np.mean(features) - 0.5
    ) < 0.01


def test_validation_tail_split(spark, tables):
    images = [{"image_id": -i} for i in range(1301)] + [
        {"image_id": -9999, "split": "test"}
    ]
    split_df = training.validation_tail_split(spark, tables(images=images)).filter(
        "position = image_id + 1300"
    )
    assert collect_sorted(
        split_df.groupBy("subset", "quick_subset").agg({"position": "max"})
    ) == [
        ("train", "train", 803),
        ("train", "validation", 870),
        ("validation", "unused", 1300),
        ("validation", "validation", 1199),
    ]
