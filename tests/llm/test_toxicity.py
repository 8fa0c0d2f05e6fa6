import random
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tallyroute.llm import queries
from tallyroute.llm.toxicity import (
    TrainingConfig,
    fit_toxicity,
    extract_hashed_features,
)
from tests.comparing import fetch_sql_rows
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_df, random_words

LABEL_SCHEMA = "doc_id long, toxic int"


def make_comments(start_id: int, count: int) -> list[tuple]:
    """Generate labeled comments with synthetic insults: a unigram, plus a bigram and a skip-gram of harmless words."""
    rows = []
    for doc_id in range(start_id, start_id + count):
        rng = random.Random(doc_id)
        words = random_words(doc_id, 40, 400)
        is_toxic = doc_id % 4 == 0
        toxic_phrases = ("Zorgbrain!", "wet sock", f"you {words[0]} turnip")
        benign_phrases = ("", "sock wet", f"turnip {words[0]} you")
        words.insert(
            rng.randrange(40), rng.choice(toxic_phrases if is_toxic else benign_phrases)
        )
        rows.append((doc_id, " ".join(words), int(is_toxic)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = make_comments(1000, 2000)
    docs_df = make_df(spark, [row[:2] for row in rows] + EDGE_CASE_ROWS)
    labels = [row[::2] for row in rows] * 2 + [
        (900, 0),
        (901, None),
        (904, 0),
        (None, 1),
        (5000, 1),
    ]
    return fit_toxicity(
        docs_df,
        make_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(class_sample=800, shard_texts=500),
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark, model):
    held_out_rows = make_comments(10_000, 300)
    scores = dict(
        model.score(make_df(spark, [row[:2] for row in held_out_rows])).collect()
    )
    assert all(
        (scores[doc_id] >= 0.5) == is_toxic for doc_id, _, is_toxic in held_out_rows
    )
    assert len(model.weights) < 100


def test_keeps_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    docs_df = make_df(
        spark, [*EDGE_CASE_ROWS, (906, LONG_TEXT.replace("w", "v") + " zorgbrain")]
    )
    non_toxic_df = model.drop_toxic(docs_df.where("doc_id IS DISTINCT FROM 905"))
    assert non_toxic_df.dtypes == docs_df.dtypes
    assert Counter(row[:2] for row in non_toxic_df.collect()) == Counter(
        EDGE_CASE_ROWS[:-1]
    )
    assert [0 <= row.score <= 1 for row in model.score(docs_df).collect()] == [True] * 9


def test_features_ignore_case_and_punctuation_and_do_not_span_documents():
    row_indices, hashes = extract_hashed_features(
        pa.array(["«Ärger», SO\u200b,much!", None, "ärger so much"])
    )
    assert (
        sorted(hashes[row_indices == 0]) == sorted(hashes[row_indices == 2])
        and len(set(hashes)) == 7
    )


def test_generalizes_to_unseen_word_variants(spark):
    """Each toxic text contains a unique variant of the same synthetic insult."""
    texts = [
        " ".join(random_words(doc_id, 30, 200) + [f"zörgb{doc_id}"] * (doc_id % 4 == 0))
        for doc_id in range(240)
    ]
    docs_df = make_df(spark, enumerate(texts))
    model = fit_toxicity(
        docs_df,
        make_df(
            spark,
            [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(200)],
            LABEL_SCHEMA,
        ),
    )
    scores = model.score(docs_df.where("doc_id >= 200")).collect()
    assert sorted(row.doc_id for row in scores if row.score >= 0.5) == list(
        range(200, 240, 4)
    )


def test_predicts_non_toxic_without_training_labels(spark):
    model = fit_toxicity(make_df(spark, []), make_df(spark, [], LABEL_SCHEMA))
    assert model.score(
        make_df(spark, [(1, "anything")])
    ).first().score == pytest.approx(1 / 3)
    assert model.drop_toxic(make_df(spark, [])).collect() == []


def test_query_is_accurate_on_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    labels = dict(fetch_sql_rows(data_dir, "SELECT doc_id, toxic FROM labels"))
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0) for row in rows
    )
    confusion_matrix = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert confusion_matrix[1, 1] >= 0.8 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.01 * confusion_matrix[0, 0]
