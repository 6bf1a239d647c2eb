from random import Random

import pytest

from runloom.llm.components import connected_components
from runloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from runloom.llm.vantage import VpTreeConfig, link_fingerprints
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_clashing_columns,
)
from tests.support import collect_sorted


def test_fingerprints_and_groups_match_brute_force(spark):
    rng = Random(0)
    originals = [generate_prose(rng, 400) for _ in range(10)]
    edited = [
        text.replace(" ", " new ", n_edits)
        for text in originals
        for n_edits in (0, 1, 3, 40)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "TWO  words",
        *originals,
        *edited,
        generate_prose(rng, 70_000),
    ]
    fingerprints = list(map(brute_force.simhash, texts))
    components = brute_force.hamming_components(fingerprints, 3)
    result = near_duplicate_groups(with_clashing_columns(documents(spark, texts)))
    assert [
        (fingerprint % 2**64, group) for _, fingerprint, group in collect_sorted(result)
    ] == list(zip(fingerprints, components))
    assert len(set(components)) < len(set(fingerprints))


@pytest.mark.parametrize(
    "sizes",
    [
        VpTreeConfig(leaf=4),
        VpTreeConfig(shard=100, sample=200),
        VpTreeConfig(shard=900, tile=300),
        VpTreeConfig(300, 50),
    ],
    ids=["one shard", "overlapping shards", "crowded shards", "forest"],
)
def test_links_fingerprints_across_partition_boundaries(spark, sizes):
    rng, fingerprints = Random(1), set()
    for _ in range(300):
        fingerprint = rng.getrandbits(64)
        for _ in range(5):
            fingerprint ^= sum(
                1 << bit for bit in rng.sample(range(64), rng.choice([1, 3, 3, 3, 4]))
            )
            fingerprints.add(fingerprint - (fingerprint >> 63 << 64))
    signed = sorted(fingerprints | set(range(64)))
    roots = brute_force.hamming_components(
        [fingerprint % 2**64 for fingerprint in signed], 3
    )
    edges = link_fingerprints(
        spark.createDataFrame(
            [(fingerprint,) for fingerprint in signed], "fingerprint long"
        ),
        3,
        sizes,
    )
    expected = [
        (signed[index], signed[root])
        for index, root in enumerate(roots)
        if root != index
    ]
    assert collect_sorted(connected_components(edges)) == expected


def test_vp_trees_stay_shallow_up_to_billions_of_fingerprints():
    shapes = [
        VpTreeConfig().shape(10**exponent, band_bits=16)
        for exponent in (3, 5, 6, 8, 10)
    ]
    assert shapes == [(0, 0), (0, 1), (6, 1), (13, 1), (16, 2)]


def test_connected_components_of_path_and_star_graphs(spark):
    path = Random(2).sample(range(200), 200)
    edges = [sorted(pair, reverse=True) for pair in zip(path, path[1:])] + [
        (999, node) for node in range(300, 600)
    ]
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 300) for node in [*range(301, 600), 999]
    ]
    assert (
        collect_sorted(
            connected_components(spark.createDataFrame(edges, "node long, root long"))
        )
        == expected
    )


def test_deduplication_keeps_one_row_per_group_and_all_columns(spark):
    first, second, third = (generate_prose(Random(seed), 50) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (9, first.replace(" ", "  ")),
        (None, first),
        (None, second),
        (None, second),
    ]
    rows += [(5, third), (2, None), (3, "")]
    docs = with_clashing_columns(
        spark.createDataFrame([(*row, None, None) for row in rows], DOCUMENTS_SCHEMA)
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated, "doc_id", "text") == [
        (None, second),
        (2, None),
        *sorted([(5, first), (5, third)]),
    ]


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
