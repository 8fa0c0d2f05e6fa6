"""Jobs that run the corpus operators on a directory with the documents, labels, embeddings and pages tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, expr, length

from tallyroute.llm.documents import read_table
from tallyroute.llm.exact_dedup import DigestIndex, mark_exact_duplicates
from tallyroute.llm.html_extraction import extract_main_text, fit_extractor
from tallyroute.llm.line_dedup import deduplicate_chunks
from tallyroute.llm.mixing import MixtureConfig, plan_mix
from tallyroute.llm.near_dedup import mark_near_duplicates
from tallyroute.llm.packing import pack_documents
from tallyroute.llm.permutation_index import PermutationIndex
from tallyroute.llm.secret_scan import (
    HEURISTIC_KIND,
    SECRET_RULES,
    find_frequent_words,
    scan_secrets,
)
from tallyroute.llm.shingles import JaccardSimilarity
from tallyroute.llm.suffix_tree import fit_language_model
from tallyroute.llm.tokenizing import resolve_tokenizer_path
from tallyroute.llm.toxicity import fit_toxicity

MIXTURE = MixtureConfig(weights=(3, 1, 2), total_share=1.5, max_epochs=2)
TOKENIZER = "byte_bpe_50k.json"
END_ID = 1


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return mark_near_duplicates(
        read_table(spark, data_dir, "documents"), JaccardSimilarity(words=3, percent=85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a suffix tree model, holding out a seventh from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(7) == 2
    scores_df = fit_language_model(docs_df, learn_from=~is_held_out).score(docs_df)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many words each document contributes to a mixture 1.5 times the corpus size, capped at two epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each segment's position and token id checksum."""
    segments_df = pack_documents(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(TOKENIZER, tokenizer_dir),
        END_ID,
    )
    return segments_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten approximate nearest neighbours of each embedding whose id is divisible by 100."""
    vectors_df = read_table(spark, data_dir, "embeddings")
    return PermutationIndex.build(vectors_df).search(
        vectors_df.where("vec_id % 100 = 0"), k=10
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a toxicity classifier, holding out a fifth of the labels from training."""
    docs_df = read_table(spark, data_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    scores_df = fit_toxicity(
        docs_df, read_table(spark, data_dir, "labels").where(~is_held_out)
    ).score(docs_df)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_path: str | None = None
) -> DataFrame:
    """Mark the document to keep for each distinct text, using the digest index at ``index_path`` or a new one."""
    index = DigestIndex(spark, index_path) if index_path else DigestIndex.scratch(spark)
    return mark_exact_duplicates(read_table(spark, data_dir, "documents"), index)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as 'kind:start:end', with counts and a digest of the rule-based findings."""

    def format_spans(findings_expr: str) -> str:
        return f"array_join(transform({findings_expr}, found -> concat_ws(':', found.kind, found.start, found.end)), ',')"

    docs_df = read_table(spark, data_dir, "documents")
    rule_findings_expr = f"filter(findings, found -> found.kind <> '{HEURISTIC_KIND}')"
    return scan_secrets(docs_df, find_frequent_words(docs_df)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(findings, found -> found.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_RULES
        ),
        f"sha2({format_spans(rule_findings_expr)}, 256) AS base_sha256",
        f"{format_spans('findings')} AS spans",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the chunks of lines that already appear earlier in the corpus."""
    return deduplicate_chunks(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages_df = read_table(spark, data_dir, "pages")
    return extract_main_text(pages_df, fit_extractor(pages_df)).withColumn(
        "n_chars", length("text").cast("long")
    )


def _assign_fold(num_folds: int) -> Column:
    return crc32(concat_ws("", col("doc_id").cast("string"))) % num_folds
