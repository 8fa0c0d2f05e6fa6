"""Test that models produce the same results after a save/load round trip. All texts are synthetic."""

from collections import Counter

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tallyroute.llm.boosting import fit_boosted_trees
from tallyroute.llm.html_extraction import load_extractor, save_extractor
from tallyroute.llm.permutation_index import IndexConfig, PermutationIndex
from tallyroute.llm.suffix_tree import LanguageModel, fit_language_model
from tallyroute.llm.toxicity import ToxicityModel, TrainingConfig, fit_toxicity
from tallyroute.runtime import scratch_scope
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_words


@pytest.mark.parametrize("texts", [0, 80])
def test_classifier_round_trip_preserves_scores_and_rejects_overwrite(
    spark, tmp_path, texts
):
    rows = [
        (doc_id, " ".join(random_words(doc_id, 20, 50) + ["zorgbrain"] * (doc_id % 2)))
        for doc_id in range(80)
    ]
    docs = make_df(spark, rows + EDGE_CASE_ROWS[:-1])
    path = str(tmp_path / "model")
    labels = make_df(
        spark,
        [(doc_id, doc_id % 2) for doc_id in range(texts)],
        "doc_id long, toxic int",
    )
    model = fit_toxicity(docs, labels, TrainingConfig(passes=1))
    model.save(spark, path)
    assert bool(len(model.weights)) == bool(texts)
    assert (
        ToxicityModel.load(spark, path).score(docs).collect()
        == model.score(docs).collect()
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        model.save(spark, path)


@pytest.mark.parametrize("texts", [0, 60])
def test_saved_language_model_loads_after_scratch_cleanup(spark, tmp_path, texts):
    rows = [
        (doc_id, f"once upon a time {' '.join(random_words(doc_id, 6, 200))}")
        for doc_id in range(60)
    ]
    docs = make_df(spark, rows)
    path = str(tmp_path / "model")
    with scratch_scope(spark):
        model = fit_language_model(make_df(spark, rows[:texts]))
        model.save(path)
        expected = sorted(model.score(docs).collect())
    assert np.allclose(
        sorted(LanguageModel.load(spark, path).score(docs).collect()),
        expected,
        rtol=1e-12,
        atol=0,
    )


@pytest.mark.parametrize("count", [0, 300])
def test_saved_vector_index_loads_after_scratch_cleanup(spark, tmp_path, count):
    points = np.random.default_rng(0).normal(size=(count, 6)).tolist()
    path = str(tmp_path / "index")
    vectors = make_df(spark, enumerate(points), "vec_id long, embedding array<double>")
    with scratch_scope(spark):
        index = PermutationIndex.build(
            vectors, IndexConfig(pivots=32, prefix=8, shard_rows=100)
        )
        index.save(path)
        expected = Counter(index.search(vectors.where("vec_id < 5"), k=2).collect())
    assert expected.total() == min(count, 10)
    assert (
        Counter(
            PermutationIndex.load(spark, path)
            .search(vectors.where("vec_id < 5"), k=2)
            .collect()
        )
        == expected
    )


def test_extractor_round_trip_preserves_margins(spark, tmp_path):
    features = np.random.default_rng(0).normal(size=(400, 5)).astype(np.float32)
    path = str(tmp_path / "model")
    model = fit_boosted_trees(
        features, (features[:, 0] > features[:, 3]).astype(np.float32)
    )
    save_extractor(spark, model, path)
    assert (
        load_extractor(spark, path).margins(features).tolist()
        == model.margins(features).tolist()
    )
