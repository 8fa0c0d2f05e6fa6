from collections import Counter

import pytest
from pyspark.sql.functions import length

from tallyroute.llm import queries
from tallyroute.llm.mixing import (
    MixtureConfig,
    mix_documents,
    plan_mix,
    compute_source_targets,
)
from tallyroute.runtime import temporary_settings
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_words, split_words

COLUMNS = "doc_id long, text string, source string"


def compute_redistributed_targets(sizes: dict, mixture: MixtureConfig) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: mixture.weights[idx % len(mixture.weights)]
        for idx, source in enumerate(sources)
    }
    capped = {}
    while True:
        remaining = mixture.total_share * sum(sizes.values()) - sum(capped.values())
        total_weight = sum(
            weights[source] for source in sources if source not in capped
        )
        targets = {
            source: remaining * weights[source] / total_weight
            for source in sources
            if source not in capped
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > mixture.max_epochs * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: mixture.max_epochs * sizes[source] for source in over_cap}


def assert_meets_targets(plan: list, mixture: MixtureConfig) -> None:
    sizes, sampled_words = Counter(), Counter()
    for row in plan:
        sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    targets = compute_redistributed_targets(sizes, mixture)
    for row in plan:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        assert 0 <= row.taken <= mixture.max_epochs * row.size
    assert all(
        abs(sampled_words[source] - target) <= 0.5 + 1e-6
        for source, target in targets.items()
    )


def test_query_meets_word_count_targets(spark, sample):
    plan = queries.source_mix(spark, sample).collect()
    assert len(plan) == 1000
    assert_meets_targets(plan, queries.MIXTURE)


def test_mix_matches_plan_with_skewed_sources_and_edge_case_rows(spark, as_if_large):
    sources = ["hot"] * 7 + ["Zed", "é", None]
    rows = [
        (doc_id, " \n".join(random_words(doc_id, doc_id % 40)), sources[doc_id % 10])
        for doc_id in range(400)
    ]
    rows += [
        (doc_id, text, "odd" if text else "void") for doc_id, text in EDGE_CASE_ROWS
    ]
    docs = make_df(spark, rows, COLUMNS).withColumn("n_chars", length("text"))
    mixture = MixtureConfig((3, 1, 2), 0.08, 2)

    plan = plan_mix(docs, mixture).collect()
    assert Counter(row[:2] for row in plan) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert_meets_targets(plan, mixture)

    mixed_docs = mix_documents(docs.repartition(3), mixture, "n_chars")
    texts = {row[0]: row[1] for row in rows}
    assert mixed_docs.dtypes == docs.dtypes
    actual_words, planned_words = Counter(), Counter()
    for row in mixed_docs.collect():
        assert texts[row.doc_id].startswith(row.text) and row.n_chars == len(row.text)
        actual_words[row.doc_id] += len(split_words(row.text))
    for row in plan:
        planned_words[row.doc_id] += row.taken
    assert actual_words == planned_words


def test_targets_for_many_sources_stay_distributed_and_are_independent_of_partition_count(
    spark, as_if_large
):
    sizes = {None: 40} | {f"host{i}": i**2 % 997 for i in range(3000)}
    sources = spark.createDataFrame(
        list(sizes.items()), "source string, source_size long"
    )
    mixture = MixtureConfig((0.3, 0.1, 0.7), 1.5, 2.2)
    results = []
    for num_partitions in (3, 7):
        with temporary_settings(
            spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            targets = compute_source_targets(sources, mixture)
            assert len(targets.inputFiles()) == num_partitions
            results.append({row.source: row.target for row in targets.collect()})
    assert (
        results[0]
        == results[1]
        == pytest.approx(compute_redistributed_targets(sizes, mixture))
    )


def test_weights_by_source_name_with_duplicate_rows_at_cutoff(spark):
    docs = make_df(spark, [(1, "a b c d", "x")] * 2 + [(2, "e f", "unlisted")], COLUMNS)
    plan = plan_mix(
        docs, MixtureConfig({"x": 1}, total_share=1.1, max_epochs=3)
    ).collect()
    assert sorted((row.doc_id, row.taken) for row in plan) == [(1, 5), (1, 5), (2, 0)]


def test_empty_input_returns_no_rows(spark):
    assert mix_documents(make_df(spark, [], COLUMNS), queries.MIXTURE).collect() == []
