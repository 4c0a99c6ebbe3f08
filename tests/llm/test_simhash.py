"""Test SimHash fingerprints and near-duplicate groups against brute-force pairwise comparison."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from kerbline.llm.components import EDGE_SCHEMA, connected_components
from kerbline.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    build_fingerprint_edges,
    find_near_duplicate_groups,
)
from tests.llm.corpus import (
    make_documents_df,
    null_last,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.made_up import make_df

BASE_TEXT = generate_text(1, 900)
ROWS = [
    *(
        (doc_id, f"{BASE_TEXT} {generate_text(doc_id, doc_id % 4)}")
        for doc_id in range(40)
    ),
    *((doc_id, generate_text(doc_id, doc_id % 9)) for doc_id in range(40, 90)),
    (90, BASE_TEXT.upper().replace(" ", "\t\n")),
    *make_edge_case_rows(),
]


def reference_fingerprint(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return sum(1 << bit for bit in majority_bits)


def label_components(num_nodes, edges):
    """Label each node with the smallest node ID in its connected component."""
    labels = np.arange(num_nodes)
    for src, dst in edges:
        min_label, max_label = sorted((labels[src], labels[dst]))
        labels[labels == max_label] = min_label
    return labels.tolist()


def brute_force_cluster_labels(fingerprints, max_distance):
    fingerprints = np.array([value % 2**64 for value in fingerprints], np.uint64)
    adjacency = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    )
    return label_components(len(fingerprints), np.argwhere(adjacency))


@pytest.fixture(scope="module")
def expected():
    fingerprints = [reference_fingerprint(text) for _, text in ROWS]
    labels = brute_force_cluster_labels(fingerprints, 2)
    component_ids = {}
    for (doc_id, _), label in zip(ROWS, labels):
        component_ids[label] = min(component_ids.get(label), doc_id, key=null_last)
    assert len(component_ids) < len(set(fingerprints))
    return [
        (row[0], fingerprint, component_ids[label], label)
        for row, fingerprint, label in zip(ROWS, fingerprints, labels)
    ]


def test_groups_match_brute_force(spark, expected):
    groups = find_near_duplicate_groups(
        make_documents_df(spark, ROWS, "fingerprint", "root")
    ).collect()
    actual = Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    )
    assert actual == Counter(row[:3] for row in expected)


def test_keeps_one_row_per_group_and_preserves_columns(spark, expected):
    docs_df = make_documents_df(spark, ROWS, "root", "text_key", "first")
    deduplicated_df = drop_near_duplicates(docs_df)
    component_ids = {label: component_id for *_, component_id, label in expected}
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        component_ids.values()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


@pytest.mark.parametrize(("distance", "cell_size"), [(2, 3), (3, 1024), (4, 10)])
def test_edges_preserve_connectivity_for_any_cell_size(
    spark, set_conf, distance, cell_size
):
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(distance)
    fingerprints = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(700):
        flipped_bits = rng.sample(range(64), rng.randint(1, distance + 1))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({value - 2**63 for value in fingerprints})

    fingerprints_df = make_df(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    )
    settings = SimHashSettings(max_distance=distance, cell_size=cell_size)
    edges = [
        map(fingerprints.index, edge)
        for edge in build_fingerprint_edges(fingerprints_df, settings).collect()
    ]
    assert label_components(len(fingerprints), edges) == brute_force_cluster_labels(
        fingerprints, distance
    )


def test_finds_components_of_path_and_star_graphs_across_tasks(spark):
    path = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (71, 70),
        (71, 70),
    ]
    edges_df = make_df(spark, [(max(edge), min(edge)) for edge in edges], EDGE_SCHEMA)
    roots = dict(connected_components(edges_df, links_per_task=40).collect())
    assert [roots.get(node, node) for node in range(200)] == label_components(
        200, edges
    )
