from collections import Counter

import pytest

import corpus_pipeline
from tallyroute.runtime import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, random_words, split_words

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a test corpus with toxicity labels and return its directory.

    Every fifth labelled document contains a synthetic insult. Document 300 is an exact duplicate of 1,
    and 301 is a near-duplicate of 2.
    """
    texts = {
        doc_id: " ".join(
            random_words(doc_id + 1, 80) + ["zorgbrain"] * (doc_id % 5 == 0)
        )
        for doc_id in range(200)
    }
    rows = [
        *texts.items(),
        (300, texts[1]),
        (301, texts[2] + " more"),
        *EDGE_CASE_ROWS[:-1],
        (905, "long " * 150_000),
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs = [
        (*row, None, ("a", "b", None)[idx % 3], row[1] and len(row[1]) or None)
        for idx, row in enumerate(rows)
    ]
    make_df(spark, docs, COLUMNS).write.parquet(f"{path}/documents.parquet")
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in texts]
    make_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


def test_each_stage_produces_expected_output(spark, folder):
    docs = source_docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder))
        assert docs.dtypes == source_docs.dtypes
        results.append(docs.collect())

    raw, non_toxic, exact_deduped, near_deduped, mixed = (
        Counter(row.doc_id for row in rows) for rows in results
    )
    assert raw - non_toxic == Counter(range(0, 200, 5))
    assert non_toxic - exact_deduped == Counter([1, 900, 904])
    assert exact_deduped - near_deduped == Counter([301])
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows) for rows in results[-2:]
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, abs=1.5)
        and mixed <= near_deduped + near_deduped
    )
    assert (
        Counter(
            row.doc_id
            for row in corpus_pipeline.run(spark, folder).where("start = 0").collect()
        )
        == mixed
    )


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_each_stage_handles_empty_input(spark, folder, stage):
    assert stage(spark, make_df(spark, [], COLUMNS), folder).collect() == []
