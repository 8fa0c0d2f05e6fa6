import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyroute.llm import expected_sql, queries
from tallyroute.llm.lsh_forest import Forest
from tallyroute.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tallyroute.llm.shingles import JaccardSimilarity
from tallyroute.runtime import temporary_settings
from tests.comparing import assert_matches_sql
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    make_df,
    random_words,
    split_words,
)


def shingles(text: str | None, size: int) -> set:
    words = split_words(text)
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, 1))
    } - {()}


def brute_force(rows: list[tuple], similarity: JaccardSimilarity) -> Counter:
    sets = [shingles(text, similarity.words) for _, text in rows]
    labels = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(sets[a] & sets[b])
        if overlap and 100 * overlap >= similarity.percent * (
            len(sets[a]) + len(sets[b]) - overlap
        ):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    min_ids = [
        min(
            (
                doc_id
                for (doc_id, _), other in zip(rows, labels)
                if other == label and doc_id is not None
            ),
            default=None,
        )
        for label in labels
    ]
    return Counter(
        (doc_id, len(s), min_id, doc_id == min_id)
        for (doc_id, _), s, min_id in zip(rows, sets, min_ids)
    )


def replace_random_words(words: list[str], num_edits: int, seed: int) -> list[str]:
    indices = random.Random(seed).sample(range(len(words)), num_edits)
    return [
        f"x{seed}-{idx}" if idx in indices else word for idx, word in enumerate(words)
    ]


def make_edge_case_texts() -> list[str]:
    """Build a cluster near the threshold, a transitive chain with dissimilar ends, and texts sharing a passage."""
    cluster = [
        replace_random_words(random_words(1, 200), seed % 8, seed) for seed in range(90)
    ]
    chain = [random_words(2, 600)[start : start + 200] for start in range(0, 400, 16)]
    overlapping = [
        random_words(3, 100) + random_words(100 + suffix_len, suffix_len)
        for suffix_len in range(4, 40)
    ]
    return [" ".join(words) for words in cluster + chain + overlapping] + [
        "One two",
        "one  TWO",
        "two one",
        "one",
        "É",
        "é",
    ]


def test_components_match_brute_force_across_many_blocks(spark, as_if_large):
    rows = [
        *enumerate(make_edge_case_texts()),
        *EDGE_CASE_ROWS,
        (906, LONG_TEXT + " more"),
    ]
    similarity = JaccardSimilarity(3, 85)
    marked_docs = mark_near_duplicates(make_df(spark, rows), similarity, block_texts=8)
    assert Counter(map(tuple, marked_docs.collect())) == brute_force(rows, similarity)


def test_finds_near_duplicates_among_many_texts_with_shared_passage(spark):
    # The passage has 60 shingles. Two texts with 5 more are near-duplicates; a text with 28 more has no match.
    passage = random_words(6, 62)
    duplicate_ids = [5_000, 25_000]
    suffix_lengths = [5 if doc_id in duplicate_ids else 28 for doc_id in range(30_000)]
    texts = [
        " ".join(passage + [f"x{doc_id}-{i}" for i in range(n)])
        for doc_id, n in enumerate(suffix_lengths)
    ]
    duplicates = mark_near_duplicates(
        make_df(spark, enumerate(texts)), JaccardSimilarity(3, 85)
    ).where("NOT kept")
    assert duplicates.select("component_id", "doc_id").collect() == [
        tuple(duplicate_ids)
    ]


def test_reports_all_sets_in_dense_region_across_partitions(spark, as_if_large):
    signatures = [bytes([node // 5] * 7) for node in range(9)]
    signatures_df = spark.createDataFrame(
        list(enumerate(signatures)), "node long, signature binary"
    )
    candidates = Forest(threshold=0.5, trees=1, min_depth=7).candidates(signatures_df)
    assert sorted(row.a for row in candidates.where("a = b").collect()) == [
        0,
        1,
        2,
        3,
        4,
    ]


def test_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.near_duplicates(spark, sample), sample, expected_sql.NEAR_DUPLICATES
    )


def test_keeps_one_row_per_component_with_inclusive_threshold(spark):
    # 104 words produce 100 shingles, 80 of which come from the first 84 words.
    first = random_words(4, 104)
    second = random_words(5, 104)
    texts = [" ".join(words) for words in (first[:84], first, second, second[:83])]
    docs = make_df(spark, [*enumerate(texts), *EDGE_CASE_ROWS])
    deduped_docs = drop_near_duplicates(docs)
    assert deduped_docs.dtypes == docs.dtypes
    assert Counter(row.doc_id for row in deduped_docs.collect()) == Counter(
        [0, 2, 3, None, *range(900, 906)]
    )


def test_empty_input_returns_no_rows(spark):
    assert mark_near_duplicates(make_df(spark, [])).collect() == []


def test_finds_candidates_across_partition_boundaries(spark, as_if_large):
    forest = Forest(threshold=0.5, trees=2, min_depth=7)
    signatures_df = spark.createDataFrame(
        [(1, bytes(14)), (2, bytes(13) + b"\1")], "node long, signature binary"
    )
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        assert forest.candidates(signatures_df).collect() == [(1, 2, 13)]


def test_dense_regions_are_searched_deeper():
    sparse = ["a00", "a10", "a20"]
    dense = ["b00", "b01", "b02", "b10", "b11", "b20"]
    keys = np.array([list(b"\0\0" + key.encode()) for key in sparse + dense])
    neighbours = Forest(0.8, trees=1, min_depth=1, max_depth=3).neighbours(keys)
    pairs = {
        pair
        for first, second, _ in neighbours
        for pair in zip(first.tolist(), second.tolist())
    }
    assert pairs == {
        (0, 1),
        (1, 2),
        (0, 2),
        (3, 4),
        (4, 5),
        (3, 5),
        (5, 6),
        (6, 7),
        (7, 8),
    }


def test_signatures_estimate_similarity_without_bias():
    texts = [
        " ".join(random_words(seed, 104)[:length])
        for seed in range(200)
        for length in (104, 84)
    ]
    forest = Forest.for_threshold(0.8)
    signatures = np.array(
        [
            list(value)
            for value in forest.signatures(
                JaccardSimilarity().sets(pa.array(texts))
            ).to_pylist()
        ]
    )
    agreement = (signatures[::2] == signatures[1::2]).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx((0.8 * 0.2 / forest.labels) ** 0.5, rel=0.2)
