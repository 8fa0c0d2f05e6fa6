import random
from collections import Counter
from itertools import groupby, pairwise

import pytest
from pyspark.sql.functions import lit, xxhash64

from tallyroute.llm import line_dedup, queries
from tallyroute.llm.line_dedup import BASE, MODULUS, ChunkingConfig, deduplicate_chunks
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_words, split_words


def get_chunk_bounds(
    hashes: list[int], config: ChunkingConfig
) -> list[tuple[int, int]]:
    def is_candidate_boundary(end: int) -> bool:
        window = hashes[max(end - config.window, 0) : end]
        rolling_hash = (
            sum(
                value * BASE**exponent
                for exponent, value in enumerate(reversed(window))
            )
            % MODULUS
        )
        return end >= config.window and rolling_hash % config.mean_lines == 0

    min_lines = config.min_lines
    candidates = filter(
        is_candidate_boundary, range(min_lines, len(hashes) - min_lines + 1)
    )
    boundaries = [
        end
        for end in candidates
        if not any(map(is_candidate_boundary, range(end - min_lines + 1, end)))
    ]
    return (
        list(pairwise([0, *boundaries, len(hashes)]))
        if len(hashes) >= min_lines
        else []
    )


def brute_force(
    spark, rows: list[tuple], config: ChunkingConfig = ChunkingConfig()
) -> Counter:
    line_counts = Counter(
        line for _, text in set(rows) for line in (text or "").split("\n")
    )
    hashes = dict(
        spark.createDataFrame(list(line_counts), "string")
        .select("value", xxhash64("value"))
        .collect()
    )
    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        lines, removed_indices = (text or "").split("\n"), set()
        non_blank_indices = [idx for idx, line in enumerate(lines) if split_words(line)]
        spans = {
            (idx, idx)
            for idx in non_blank_indices
            if len(split_words(lines[idx])) > config.passage_words
        }
        for is_repeated, (*run,) in groupby(
            non_blank_indices, lambda idx: line_counts[lines[idx]] > 1
        ):
            bounds = (
                get_chunk_bounds([hashes[lines[idx]] for idx in run], config)
                if is_repeated
                else []
            )
            spans.update((run[start], run[end - 1]) for start, end in bounds)
        for first, last in sorted(spans):
            chunk = tuple(lines[first : last + 1])
            removed_indices.update(range(first, last + 1) if chunk in seen else ())
            seen.add(chunk)
        retained_lines = [
            line for idx, line in enumerate(lines) if idx not in removed_indices
        ]
        results[doc_id, text] = (
            doc_id,
            "\n".join(retained_lines),
            len(lines),
            len(removed_indices),
        )
    return Counter(results[row] for row in rows)


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(
        spark, fetch_sql_rows(sample, "SELECT doc_id, text FROM documents")
    )
    assert (
        Counter(row[:4] for row in queries.deduplicated_lines(spark, sample).collect())
        == expected
    )
    assert any(removed for *_, removed in expected)


def test_removes_duplicate_passage_at_any_offset_and_keeps_edge_case_rows(
    spark, as_if_large
):
    passage = [f"shared line {i}" for i in range(40)]
    unique_lines = [
        [f"own line {doc_id}.{i}" for i in range(doc_id % 7)] for doc_id in range(60)
    ]
    rows = [
        (doc_id, "\n".join([*lines, *passage, f"end {doc_id}"]))
        for doc_id, lines in enumerate(unique_lines)
    ]
    rows += [
        *EDGE_CASE_ROWS,
        rows[0],
        (None, rows[1][1]),
        (70, "\n" * 30),
        (71, "\n" * 30),
    ]
    rows += [(72, "\n".join(random_words(1, 30_000, 50)))]
    results = deduplicate_chunks(make_df(spark, rows)).collect()
    assert Counter(row[:4] for row in results) == brute_force(spark, rows)
    for row in results:
        if row.doc_id in range(1, 60):
            assert row.removed_lines >= 25 and row.text.startswith(
                "\n".join(unique_lines[row.doc_id])
            )
        if row.doc_id in range(2, 60):
            assert row.removed == [(len(unique_lines[row.doc_id]) + 1, 40)]


def test_fully_removes_short_duplicate_passages_and_keeps_single_short_lines(spark):
    at_threshold = " ".join(random_words(1, 50))
    above_threshold = " ".join(random_words(2, 51))
    passages = [
        "one\ntwo",
        "three\n\nfour\nfive",
        above_threshold,
        at_threshold,
        "Read more",
    ]
    texts = [
        f"before {doc_id}\n{passage}\nafter {doc_id}"
        for doc_id, passage in enumerate(passages * 2)
    ]
    results = (
        deduplicate_chunks(make_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    texts[5:8] = ["before 5\nafter 5", "before 6\nafter 6", "before 7\nafter 7"]
    assert [row.text for row in results] == texts
    assert [row.removed for row in results[5:8]] == [[(2, 2)], [(2, 4)], [(2, 1)]]


@pytest.mark.parametrize(
    "chunking", [ChunkingConfig(1, 2, 1, 2), ChunkingConfig(3, 2, 3, 2)]
)
def test_custom_chunking_matches_brute_force_and_preserves_distinct_lines(
    spark, chunking
):
    rng = random.Random(0)
    common_lines = ["a", "b", "", " ", "three long words"]
    rows = [
        (
            doc_id,
            "\n".join(rng.choices([*common_lines, f"own {doc_id}"], k=doc_id % 14)),
        )
        for doc_id in range(200)
    ]
    results = deduplicate_chunks(make_df(spark, rows), chunking).collect()
    assert Counter(row[:4] for row in results) == brute_force(spark, rows, chunking)
    before, after = (
        {line for row in docs for line in row[1].split("\n") if line.strip()}
        for docs in (rows, results)
    )
    assert before == after


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original = line_dedup.line_chunks
    monkeypatch.setattr(
        line_dedup,
        "line_chunks",
        lambda *args: original(*args).withColumn("chunk_hash", lit(0)),
    )
    docs = make_df(spark, enumerate(["a\nb", "a\nB", "a\nb", "B\na"]))
    results = (
        deduplicate_chunks(docs, ChunkingConfig(mean_lines=10**6))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.text, row.removed) for row in results] == [
        ("a\nb", []),
        ("a\nB", []),
        ("", [(1, 2)]),
        ("B\na", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_chunks(make_df(spark, [])).collect() == []
