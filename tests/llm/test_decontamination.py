"""Test WAND retrieval against brute-force scoring, and detection of injected benchmark leaks."""

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    preserves_input_columns,
    generate_words,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples
from tourcube.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from tourcube.llm.wand import BlockMaxIndex


def create_benchmark_df(spark, rows):
    rows = [
        (item_id, *(part and " ".join(part) for part in parts))
        for item_id, *parts in rows
    ]
    return spark.createDataFrame(rows, "item_id string, question string, answer string")


@pytest.mark.parametrize("block_size", [1, 4, 64])
@pytest.mark.parametrize("threshold", [0.2, 1.5, 3.0])
def test_wand_search_matches_brute_force_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    weights = rng.random((60, 300)) ** 3 * (
        rng.random((60, 300)) < rng.random((60, 1)) ** 2
    )
    queries = rng.random((80, 60)) < rng.random((80, 1)) * 0.4
    terms, items = np.nonzero(weights)
    index = BlockMaxIndex(terms, items, weights[terms, items], block_size)
    query_ids, query_terms = np.nonzero(queries)
    postings = index.lists_of(query_terms)
    hits = sorted(
        index.search(query_ids[postings >= 0], postings[postings >= 0], threshold)
    )
    scores = queries @ weights
    assert hits and [hit[:2] for hit in hits] == list(
        zip(*np.nonzero(scores >= threshold))
    )
    np.testing.assert_allclose([hit[2] for hit in hits], scores[scores >= threshold])


@pytest.mark.parametrize(
    "leaks", [DecontaminationConfig(), DecontaminationConfig(index_words=400)]
)
def test_classifies_leaks_at_any_offset(spark, leaks):
    items = [
        (f"item{i}", generate_words(i, 24), generate_words(50 + i, 20))
        for i in range(20)
    ]
    items.append(("long", generate_words(80, 150), generate_words(81, 50)))
    full_item = items[0][1] + items[0][2]
    texts = [
        generate_words(100, 40) + items[1][1] + generate_words(101, 40),
        generate_words(102, 40) + items[2][2],
        [
            f"{word.upper()},"
            for word in apply_random_edits(items[3][1] + items[3][2], 3, 1)
        ],
        generate_words(103, 190) + items[20][1] + items[20][2],
        items[4][1][:7] + generate_words(104, 50),
        sorted(items[5][1] + items[5][2]),
        *(
            generate_words(200 + offset, offset) + full_item + generate_words(105, 300)
            for offset in range(150, 420, 9)
        ),
    ]
    leaks_df = find_leaks(
        documents(spark, texts), create_benchmark_df(spark, items), leaks
    )
    full_leak = "question and answer"
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "leak") == [
        (0, "item1", "question"),
        (1, "item2", "answer"),
        (2, "item3", full_leak),
        (3, "long", full_leak),
        *((doc_id, "item0", full_leak) for doc_id in range(6, len(texts))),
    ]
    verbatim_scores = collect_sorted_tuples(
        leaks_df.filter("doc_id > 2"), "score", "question_overlap", "answer_overlap"
    )
    np.testing.assert_allclose(verbatim_scores, 1)


def test_detects_short_question_or_answer_of_long_item(spark):
    items = [
        ("worked", generate_words(1, 12), generate_words(2, 400)),
        ("reading", generate_words(3, 400), generate_words(4, 12)),
    ]
    texts = [
        generate_words(5, 90) + items[0][1],
        items[1][2] + generate_words(6, 90),
        items[0][2][:12],
    ]
    leaks_df = find_leaks(documents(spark, texts), create_benchmark_df(spark, items))
    assert collect_sorted_tuples(leaks_df, "doc_id", "item_id", "leak") == [
        (0, "worked", "question"),
        (1, "reading", "answer"),
    ]


def test_scores_are_normalized_by_item_bm25_self_score(spark):
    items = [("a", "x x y".split(), ["z"]), ("b", ["y"], ["w"])]
    config = DecontaminationConfig(term_words=1, overlap_words=1, min_words=2)
    leaks_df = find_leaks(
        documents(spark, ["x y"]), create_benchmark_df(spark, items), config
    )
    length_norm = 1.2 * (0.25 + 0.75 * 4 / 3)
    x, y, z = np.log([2, 1.2, 2]) * [
        2 / (2 + length_norm),
        1 / (1 + length_norm),
        1 / (1 + length_norm),
    ]
    assert collect_sorted_tuples(leaks_df, "item_id", "score") == [
        ("a", pytest.approx((x + y) / (x + y + z)))
    ]


def test_handles_edge_cases_duplicates_and_long_texts(spark):
    question = generate_words(1, 20)
    items = [("a", question, None), ("a", question, None), (None, question, None)]
    items = create_benchmark_df(
        spark, [*items, ("none", None, None), ("tiny", ["two"], ["spaces"])]
    )
    contaminated_rows = [
        (1, question),
        (1, question),
        (None, question),
        (2, generate_words(2, 100_000) + question),
    ]
    clean_rows = [(1, "clean"), (None, "clean"), *enumerate(EDGE_CASE_TEXTS, 100)]
    docs_df = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    actual = collect_sorted_tuples(
        find_leaks(docs_df, with_conflicting_columns(items)),
        "doc_id",
        "item_id",
        "leak",
    )
    assert actual == [
        (doc_id, item_id, "question")
        for doc_id in (None, 1, 2)
        for item_id in (None, "a")
    ]

    clean_df = drop_contaminated(docs_df, items)
    assert collect_sorted_tuples(clean_df, "doc_id", "text") == collect_sorted_tuples(
        documents(spark, clean_rows), "doc_id", "text"
    )
    assert preserves_input_columns(clean_df, docs_df)
    assert find_leaks(docs_df, items.limit(0)).isEmpty()


def test_splits_text_into_question_and_answer(spark):
    texts = ["Why? And who?\nNobody.", "a b c d e f g h", "Is it so or not?", None]
    items_df = spark.createDataFrame(enumerate(texts), "item_id int, text string")
    assert [
        row[1:] for row in collect_sorted_tuples(split_question_answer(items_df))
    ] == [
        ("Why? And who?", "\nNobody."),
        ("a b c d e f ", "g h"),
        ("Is it so or ", "not?"),
        ("", ""),
    ]
