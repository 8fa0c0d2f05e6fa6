import hashlib
from collections import Counter

import pyarrow.parquet as pq

from tallyroute.llm import expected_sql, queries
from tallyroute.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    mark_exact_duplicates,
)
from tests.comparing import assert_matches_sql
from tests.llm.corpus import CONFLICTING_COLUMNS, LONG_TEXT, EDGE_CASE_ROWS, make_df


def collect_dedup_results(docs_df, index) -> Counter:
    return Counter(row[:4] for row in mark_exact_duplicates(docs_df, index).collect())


def test_exact_duplicates_query_matches_sql(spark, sample):
    assert_matches_sql(
        queries.exact_duplicates(spark, sample), sample, expected_sql.EXACT_DUPLICATES
    )


def test_deduplicates_edge_cases_and_skewed_text(spark, as_if_large):
    docs_df = make_df(
        spark,
        [
            *EDGE_CASE_ROWS,
            *((doc_id, "hot") for doc_id in range(300)),
            (300, "Hot"),
            (None, "hot"),
        ],
    )
    rows = mark_exact_duplicates(docs_df, DigestIndex.scratch(spark)).collect()
    assert Counter(row[:4] for row in rows) == {
        **{(doc_id, 299, 301, doc_id == 299): 1 for doc_id in (*range(300), None)},
        **{(doc_id, doc_id, 1, True): 1 for doc_id in (300, 902, 903, 905, None)},
        (900, 901, 2, False): 1,
        (901, 901, 2, True): 1,
        (904, 904, 2, True): 2,
    }
    assert {row.doc_id: row.text_sha256 for row in rows}[905] == hashlib.sha256(
        LONG_TEXT.encode()
    ).hexdigest()

    deduplicated_df = drop_exact_duplicates(docs_df, DigestIndex.scratch(spark))
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter((row.doc_id, *row[2:]) for row in deduplicated_df.collect()) == {
        (doc_id, *CONFLICTING_COLUMNS): 1
        for doc_id in (299, 300, 901, 902, 903, 904, 905, None)
    }


def test_index_persists_after_catalog_drop_and_stores_unique_digests(spark, tmp_path):
    first_df = make_df(spark, [(1, "a"), (2, "a"), (3, "b")])
    second_df = make_df(spark, [(7, "a"), (8, "c"), (9, "c")])
    collect_dedup_results(first_df, DigestIndex(spark, str(tmp_path), buckets=2))
    for table in spark.sql("SHOW TABLES LIKE 'digest_index_*'").collect():
        spark.sql(f"DROP TABLE {table.tableName}")

    index = DigestIndex(spark, str(tmp_path), buckets=5)
    for _ in range(2):
        assert set(collect_dedup_results(second_df, index)) == {
            (7, 2, 1, False),
            (8, 9, 2, False),
            (9, 9, 2, True),
        }
    assert not collect_dedup_results(make_df(spark, []), index)
    digests_per_file = [
        pq.read_table(path)["digest"].to_pylist() for path in tmp_path.glob("*.parquet")
    ]
    assert sum(map(len, digests_per_file)) == 3 and all(
        digests == sorted(digests) for digests in digests_per_file
    )


def test_anti_join_uses_sort_merge_without_shuffling_index(spark):
    index = DigestIndex.scratch(spark)
    batch_df = spark.range(100).selectExpr(
        "unhex(sha2(string(id), 256)) AS digest", "id AS keep_id"
    )
    index.add(batch_df)
    plan = index.unseen(batch_df)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "LeftAnti" in plan and "Bucketed: true" in plan
    assert plan.count("Exchange") == 1
