import hashlib

import yaml

from runloom.plans import sweeps
from runloom.plans.sweeps.conditional import (
    NETWORK_TREE,
    ConditionalSearchConfig,
    sample_tree,
)
from tests.support import collect_sorted


def reference_tree_config(tree, key):
    config = {}
    for name, values in tree.items():
        draw = int(hashlib.md5(f"{key}:{name}".encode()).hexdigest()[:8], 16) / 2**32
        choice = list(values)[int(draw * len(values))]
        config[name] = str(choice).lower()
        config |= (
            reference_tree_config(values[choice], key)
            if isinstance(values, dict)
            else {}
        )
    return config


def test_large_tree_sampling_is_independent_of_partition_count(spark, settings):
    tree = NETWORK_TREE
    for level in range(25):
        tree = {f"choice_{level}": {"stop": {}, **dict.fromkeys(range(30), tree)}}
    sweeps_df = spark.createDataFrame(
        [("s", 0, 600), ("t", 1, None), ("u", 1, -1)], ["sweep_id", "seed", "run_cap"]
    )
    expected = {
        ("s", trial_no): reference_tree_config(tree, f"0:s:{trial_no}")
        for trial_no in range(600)
    }
    for n_partitions in ("1", "5"):
        with settings({"spark.sql.shuffle.partitions": n_partitions}):
            assert {
                row[:2]: row.config for row in sample_tree(sweeps_df, tree).collect()
            } == expected
    assert any("width_6" in config for config in expected.values())


def test_yaml_tree_writes_one_row_per_trial(spark, tables, store):
    tree = yaml.safe_load("optimizer: {sgd: {momentum: 1..9}, adam: }")
    input_dir = tables(
        sweeps=[{"sweep_id": sweep_id, "run_cap": 4} for sweep_id in "st"],
        sweep_settings=[{"sweep_id": "s", "seed": 0}],
    )
    result = sweeps.conditional_random_trials(
        spark, input_dir, ConditionalSearchConfig(output_dir=store.root, tree=tree)
    )
    equivalent_tree = {"optimizer": {"sgd": {"momentum": range(1, 10)}, "adam": {}}}
    expected = {
        (sweep_id, trial_no): reference_tree_config(
            equivalent_tree, f"{seed}:{sweep_id}:{trial_no}"
        )
        for sweep_id, seed in (("s", 0), ("t", 1_000_000))
        for trial_no in range(4)
    }
    assert {
        row[:2]: row.config for row in store.read("sampled_trials").collect()
    } == expected
    assert collect_sorted(result) == sorted(
        (*trial, *param)
        for trial, config in expected.items()
        for param in config.items()
    )
