"""Test near-duplicate clustering against brute-force pairwise alignment."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    documents,
    edit_distance,
    apply_random_edits,
    preserves_input_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tourcube.llm import frames, near_duplicates
from tourcube.llm.alignment import (
    NO_ALIGNMENT,
    banded_edit_distances,
    unmatched_symbols,
)
from tourcube.llm.components import connected_components
from tourcube.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tourcube.llm.order_minhash import compute_sketch_keys
from tourcube.llm.words import tokenize_normalized


def compute_component_roots(num_nodes: int, edges) -> list[int]:
    roots = list(range(num_nodes))
    for src, dst in edges:
        min_root, max_root = sorted((roots[src], roots[dst]))
        roots = [min_root if root == max_root else root for root in roots]
    return roots


def brute_force_clusters(texts: list[list[str]]) -> list[int]:
    shingles = [
        [hash(tuple(words[i : i + 5])) for i in range(len(words) - 4)]
        for words in texts
    ]

    def is_near_duplicate(left: list[int], right: list[int]) -> bool:
        max_length = max(len(left), len(right))
        return (
            5 * len(set(left) - set(right))
            <= max_length
            >= 5 * edit_distance(left, right)
        )

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_near_duplicate(shingles[a], shingles[b])]
    return compute_component_roots(len(texts), edges)


def test_banded_alignment_agrees_with_full_edit_distance():
    rng = np.random.default_rng(1)
    pairs = [
        [rng.integers(0, 3, rng.integers(0, 30)) for _ in "ab"] for _ in range(400)
    ]
    for shift in (20, 45, 70):
        base = rng.integers(0, 1000, 300)
        pairs += [
            (base, np.roll(base, shift)),
            (base, base[shift:]),
            (base[shift:], base),
        ]
    distances = np.array([edit_distance(a.tolist(), b.tolist()) for a, b in pairs])
    assert all(
        unmatched_symbols(*pair) <= distance for pair, distance in zip(pairs, distances)
    )
    assert (banded_edit_distances(*zip(*pairs), distances) == distances).all()
    assert (banded_edit_distances(*zip(*pairs), distances - 1) == NO_ALIGNMENT).all()
    upper_bounds = banded_edit_distances(*zip(*pairs), distances + 40)
    assert ((distances <= upper_bounds) & (upper_bounds <= distances + 40)).all()


def test_sketches_are_sensitive_to_order_and_repetition():
    words = [f"w{i}" for i in range(200)]
    texts = [words, words, apply_random_edits(words, 4, 1), words[::-1], words * 3]
    keys = compute_sketch_keys(
        tokenize_normalized(pa.array(map(" ".join, texts))), 1, 3, 200
    )
    identical, edited, reversed_, tripled = (keys[1:] == keys[0]).mean(axis=1)
    assert identical == 1 and edited > 0.8 and reversed_ == 0 and tripled < 0.1


def test_connected_components_of_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(nodes[:39], nodes[1:40]),
        *((nodes[59], leaf) for leaf in nodes[40:55]),
        (3, 3),
    ]
    with frames.working_tables(spark) as store:
        actual = collect_sorted_tuples(
            connected_components(spark.createDataFrame(edges * 2), store)
        )
    roots = compute_component_roots(60, edges)
    assert actual == [(node, root) for node, root in enumerate(roots) if node != root]


def test_clusters_match_brute_force(spark):
    variants = [apply_random_edits(generate_words(1, 90), i % 6, i) for i in range(70)]
    edit_chain = [generate_words(2, 90)]
    for step in range(12):
        edit_chain.append(apply_random_edits(edit_chain[-1], 3, 100 + step))
    boilerplate = [
        generate_words(3, 60) + generate_words(200 + i, 2 * i) for i in range(30)
    ]
    halves = generate_words(4, 50), generate_words(5, 50)
    texts = [
        *variants,
        *edit_chain,
        *boilerplate,
        halves[0] + halves[1],
        halves[1] + halves[0],
    ]
    random.Random(1).shuffle(texts)
    expected = brute_force_clusters(texts)
    clusters_df = cluster_near_duplicates(documents(spark, texts))
    assert collect_sorted_tuples(
        clusters_df, "doc_id", "class_id", "class_size", "kept"
    ) == [
        (doc_id, root, expected.count(root), doc_id == root)
        for doc_id, root in enumerate(expected)
    ]


def test_clusters_do_not_depend_on_leader_pairs(spark, monkeypatch):
    original_fn = near_duplicates._pairs_with_leaders
    monkeypatch.setattr(
        near_duplicates,
        "_pairs_with_leaders",
        lambda *args: original_fn(*args).limit(0),
    )
    texts = [apply_random_edits(generate_words(i % 3, 90), i % 5, i) for i in range(60)]
    actual = collect_sorted_tuples(
        cluster_near_duplicates(documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == list(enumerate(brute_force_clusters(texts)))


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    words = generate_words(1, 104)
    other_words = generate_words(2, 104)
    long_doc = generate_words(3, 100_000)
    rows = [(1, None), (2, ""), (3, "..."), (4, "!")]
    rows += [(5, "Too short."), (6, "too SHORT"), (7, "Too")]
    rows += [(10, words), (10, words), (None, words), (11, words[:84])]
    rows += [(10, other_words), (12, other_words[:83]), (None, generate_words(4, 30))]
    rows += [
        (20, long_doc),
        (21, apply_random_edits(long_doc, 300, 1)),
        (22, long_doc[:70_000] + generate_words(5, 30_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    actual = collect_sorted_tuples(
        cluster_near_duplicates(docs_df), "doc_id", "class_id", "kept"
    )
    expected_duplicates = [(None, 10), (2, 1), (6, 5), (10, 10), (11, 10), (21, 20)]
    retained_ids = [None, 1, 3, 4, 5, 7, 10, 10, 12, 20, 22]
    assert [row[:2] for row in actual if not row[2]] == expected_duplicates
    assert [row[:2] for row in actual if row[2]] == list(
        zip(retained_ids, retained_ids)
    )

    deduplicated_df = drop_near_duplicates(docs_df)
    assert [
        doc_id for (doc_id,) in collect_sorted_tuples(deduplicated_df, "doc_id")
    ] == retained_ids
    assert preserves_input_columns(deduplicated_df, docs_df)


def test_rejects_threshold_too_low_for_sketch_count():
    with pytest.raises(ValueError, match="more sketches"):
        SimilarityConfig(threshold=0.3)
