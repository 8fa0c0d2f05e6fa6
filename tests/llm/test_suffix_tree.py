import math
import random
import zlib
from collections import Counter, defaultdict
from dataclasses import replace
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, udf

from tallyroute.llm import parcels, queries, string_counts, suffix_tree, symbol_strings
from tallyroute.llm.suffix_tree import (
    END,
    TreeGrowthConfig,
    LanguageModel,
    fit_language_model,
)
from tallyroute.llm.words import Words
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, split_words

GROWTH_CONFIG = TreeGrowthConfig(min_count=4, evidence=1.0, smoothing=5.0)


def make_sentences(seed: int, count: int) -> list[str]:
    """Generate sentences with phrases whose last word depends on the word three positions earlier."""
    rng = random.Random(seed)
    phrases = ["red in the morning", "Blue in the night", "so", "so so"]
    return [
        " ".join(
            rng.choice([*phrases, f"rare{rng.randrange(300)}"])
            for _ in range(rng.randrange(8))
        )
        for _ in range(count)
    ]


def brute_force(training: list[str], config: TreeGrowthConfig):
    """Fit a pure-Python reference model and return a function mapping a text to its token counts, base score and score."""
    word_counts = Counter(
        word for text in training for word in [*split_words(text), " end"]
    )
    smoothed_total = sum(word_counts.values()) + len(word_counts) + 1

    def encode(text):
        return (
            " start",
            *(
                word if word_counts[word] >= config.min_count else " rare"
                for word in split_words(text)
            ),
            " end",
        )

    unigram_probs = Counter({" rare": 1 / smoothed_total})
    ngram_counts = Counter()
    successors_by_context = defaultdict(dict)
    for word, count in word_counts.items():
        unigram_probs[word if count >= config.min_count else " rare"] += (
            count + 1
        ) / smoothed_total
    for sequence in map(encode, training):
        for size in range(1, config.max_context + 2):
            ngram_counts.update(
                sequence[start : start + size]
                for start in range(len(sequence) - size + 1)
            )
    for ngram, count in ngram_counts.items():
        if count >= config.min_count:
            successors_by_context[ngram[:-1]][ngram[-1]] = count

    @cache
    def conditional_prob(context, symbol):
        if not context:
            return unigram_probs[symbol]
        context_count = ngram_counts[context]
        successors = successors_by_context[context]
        backoff_prob = conditional_prob(context[1:], symbol)
        bins = [
            (count, conditional_prob(context[1:], successor))
            for successor, count in successors.items()
        ]
        other_bin = (
            context_count - sum(successors.values()),
            max(1 - sum(expected for _, expected in bins), 1e-16),
        )
        divergence = sum(
            count * math.log(count / context_count / expected)
            for count, expected in [*bins, other_bin]
            if count
        )
        if divergence <= config.evidence * (len(bins) + 1):
            return backoff_prob
        count = successors.get(symbol, other_bin[0] * backoff_prob / other_bin[1])
        return (count + config.smoothing * backoff_prob) / (
            context_count + config.smoothing
        )

    def score(text):
        tokens = [*split_words(text), " end"]
        symbols = encode(text)
        base_score = sum(
            math.log10((word_counts[token] + 1) / smoothed_total) for token in tokens
        )
        gain = sum(
            math.log10(
                conditional_prob(
                    symbols[max(i - config.max_context, 0) : i], symbols[i]
                )
                / unigram_probs[symbols[i]]
            )
            for i in range(1, len(symbols))
        )
        return (
            len(tokens),
            sum(token in word_counts for token in tokens),
            sum(word_counts.values()),
            base_score,
            base_score + gain,
        )

    return score


@pytest.fixture(scope="module")
def training() -> list:
    return [*make_sentences(0, 400), None, ""]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_language_model(make_df(spark, enumerate(training)), GROWTH_CONFIG)


def test_scores_match_brute_force(spark, as_if_large, model, training):
    rows = [*enumerate(make_sentences(1, 60)), *EDGE_CASE_ROWS]
    reference_scorer = brute_force(training, GROWTH_CONFIG)
    scored_rows = model.score(make_df(spark, rows)).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored_rows:
        assert row[1:6] == pytest.approx(
            reference_scorer(dict(rows)[row.doc_id]), rel=1e-9
        )


@pytest.mark.parametrize(
    "history", ["", "red", "red in the", "so blue in the", "never seen", "night night"]
)
def test_next_symbol_probabilities_are_positive_and_sum_to_one(model, history):
    tree = model.tree
    words = Words.of(pa.array([history]))
    context = tree.symbols(words, tree.ranks(words))[:-2]
    unigram_probs = tree.levels[0].chances
    probs = [
        unigram_probs[symbol] * 10 ** tree.gains(np.append(context, symbol))[0][-1]
        for symbol in range(END, len(unigram_probs))
    ]
    assert sum(probs) == pytest.approx(1) and min(probs) > 0


def test_uses_long_context_when_predictive(spark, model):
    docs_df = make_df(spark, enumerate(["red in the morning", "red in the night"]))
    seen_phrase, unseen_phrase = model.score(docs_df).orderBy("doc_id").collect()
    assert (
        seen_phrase.score > unseen_phrase.score + 1.5 and seen_phrase.mean_context > 1
    )


def test_learns_rare_phrase_in_large_corpus(spark):
    training = [*["so " * 1000] * 1100, *["amber birch cedar dune"] * 4]
    texts = ["amber birch cedar dune", "dune cedar birch amber"]
    reference_scorer = brute_force(training, TreeGrowthConfig())
    model = fit_language_model(make_df(spark, enumerate(training)))
    seen_phrase, reversed_phrase = (
        model.score(make_df(spark, enumerate(texts))).orderBy("doc_id").collect()
    )
    assert [seen_phrase.score, reversed_phrase.score] == pytest.approx(
        [reference_scorer(text)[-1] for text in texts], rel=1e-9
    )
    assert seen_phrase.score > reversed_phrase.score + 10


@pytest.mark.parametrize("share, sieve_cells", [(0.06, 1 << 10), (1.0, 1)])
def test_joined_and_broadcast_ngrams_give_same_scores(
    spark, model, training, monkeypatch, tmp_path, share, sieve_cells
):
    docs_df = make_df(spark, enumerate([*make_sentences(1, 60), *training]))
    expected = sorted(model.score(docs_df).collect())
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", share)
    monkeypatch.setattr(symbol_strings, "SIEVE_CELLS", sieve_cells)
    path = str(tmp_path / "model")
    fit_language_model(
        make_df(spark, enumerate(training)),
        replace(GROWTH_CONFIG, broadcast_share=share),
    ).save(path)
    join_model = LanguageModel.load(spark, path)
    assert join_model.strings.count() > model.strings.count() == 0
    assert np.allclose(
        sorted(join_model.score(docs_df).collect()), expected, rtol=1e-9, atol=0
    )


@pytest.mark.parametrize("trunk_count, max_context", [(40, 3), (100, 1), (100, 0)])
def test_scores_are_independent_of_partitioning(
    spark, training, monkeypatch, trunk_count, max_context
):
    config = replace(GROWTH_CONFIG, max_context=max_context, broadcast_share=0.07)
    texts = [*make_sentences(1, 60), *training]
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.07)
    monkeypatch.setattr(string_counts, "TRUNK_COUNT", trunk_count)
    monkeypatch.setattr(parcels, "GROUP_ROWS", 100)
    scored_df = fit_language_model(make_df(spark, enumerate(training)), config).score(
        make_df(spark, enumerate(texts))
    )
    expected = list(map(brute_force(training, config), texts))
    assert np.allclose(
        [row[1:6] for row in sorted(scored_df.collect())], expected, rtol=1e-9, atol=0
    )


def test_longer_contexts_need_no_extra_passes(spark, training):
    docs_df = make_df(spark, enumerate(training))
    sc = spark.sparkContext

    def count_jobs(max_context: int) -> int:
        job_group = f"contexts of {max_context}"
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            fit_language_model(
                docs_df,
                replace(GROWTH_CONFIG, max_context=max_context, broadcast_share=1.0),
            ).score(docs_df)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    # Adaptive query execution may add or remove a job or two.
    assert count_jobs(3) <= count_jobs(1) + 3


def test_query_encodes_each_text_once(spark, training, monkeypatch):
    read_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def count_reads(text):
        read_count.add(1)
        return text

    docs_df = make_df(spark, enumerate(training)).withColumn(
        "text", count_reads("text")
    )
    monkeypatch.setattr(queries, "read_table", lambda *_: docs_df)
    rows = queries.language_model_scores(spark, "").collect()
    assert len(rows) == len(training)
    # Training texts are read one extra time to build the vocabulary.
    assert read_count.value == len(rows) + sum(not row.held_out for row in rows)


def test_trains_only_on_rows_matching_filter(spark, training, monkeypatch):
    monkeypatch.setattr(suffix_tree, "COMMON_SHARE", 0.07)
    rows = [*enumerate(training), *EDGE_CASE_ROWS, (907, "so " * 70_000)]
    config = replace(GROWTH_CONFIG, broadcast_share=0.07)
    docs_df = make_df(spark, rows)
    is_even = col("doc_id") % 2 == 0
    reference_scorer = brute_force(
        [text for doc_id, text in rows if doc_id is not None and doc_id % 2 == 0],
        config,
    )
    model = fit_language_model(docs_df, config, learn_from=is_even)
    for input_rows, input_df in [
        (rows, docs_df),
        ([(0, "so red in")], make_df(spark, [(0, "so red in")])),
    ]:
        actual = model.score(input_df).collect()
        assert Counter(row.doc_id for row in actual) == Counter(
            doc_id for doc_id, _ in input_rows
        )
        assert np.allclose(
            [row[1:6] for row in actual],
            [reference_scorer(dict(input_rows)[row.doc_id]) for row in actual],
            1e-9,
            0,
        )
        assert all(row.mean_context > 0.99 for row in actual if row.doc_id == 907)


@pytest.mark.parametrize("highest", [2**31 - 1, 2**40])
def test_ngram_counts_are_exact_for_large_symbol_ids(highest):
    patches = highest - np.random.default_rng(0).integers(6, size=300)
    encoded_text = np.array(
        [
            symbol_strings.START,
            *[symbol_strings.RARE] * len(patches),
            END,
            symbol_strings.ABSENT,
        ],
        np.int32,
    )
    batch = pa.record_batch(
        {"symbols": [encoded_text.tobytes()], "patches": [patches.tobytes()]}
    )
    ((_, symbols, _),) = symbol_strings.iter_symbol_batches([batch])
    sequence = (symbol_strings.START, *patches, END)
    counts_by_length = string_counts._count_branch_ngrams(
        list(symbol_strings.sliding_windows(symbols, 3)),
        np.zeros(len(encoded_text), int),
        3,
    )
    for length, (ngrams, counts) in zip([1, 2, 3], counts_by_length, strict=True):
        expected = Counter(
            sequence[start : start + length]
            for start in range(len(sequence) - length + 1)
        )
        actual = zip(map(tuple, ngrams[:length][::-1].T), counts[length - 1])
        assert sorted(actual) == sorted(
            pair for pair in expected.items() if pair[1] >= 3
        )


def test_handles_empty_training_and_scoring_data(spark):
    untrained_model = fit_language_model(make_df(spark, []))
    assert untrained_model.score(make_df(spark, [(1, "a b")])).collect() == [
        (1, 3, 0, 0, 0.0, 0.0, 0.0)
    ]
    assert untrained_model.score(make_df(spark, [])).collect() == []


def test_query_beats_unigram_baseline_on_held_out_documents(spark, sample):
    tokens_by_doc = {
        doc_id: [*split_words(text), ""]
        for doc_id, text in fetch_sql_rows(sample, "SELECT doc_id, text FROM documents")
    }
    held_out_ids = {
        doc_id for doc_id in tokens_by_doc if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    counts = Counter(
        token
        for doc_id in tokens_by_doc.keys() - held_out_ids
        for token in tokens_by_doc[doc_id]
    )
    total = counts.total()
    rows = queries.language_model_scores(spark, sample).collect()
    assert len(rows) == len(tokens_by_doc)
    for row in rows:
        tokens = tokens_by_doc[row.doc_id]
        assert row[1:5] == (
            row.doc_id in held_out_ids,
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        base_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(base_score, rel=1e-10)
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    assert sum(row.score > row.base_score for row in rows if row.held_out) > 0.8 * len(
        held_out_ids
    )
