"""Pipeline that turns raw documents into packed training sequences.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the directory containing the corpus tables. All but the
last preserve the schema of ``docs``. Null text is treated as empty, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tallyroute.llm.documents import read_table
from tallyroute.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tallyroute.llm.mixing import mix_documents
from tallyroute.llm.near_dedup import drop_near_duplicates
from tallyroute.llm.packing import pack_documents
from tallyroute.llm.queries import END_ID, MIXTURE, TOKENIZER
from tallyroute.llm.shingles import JaccardSimilarity
from tallyroute.llm.tokenizing import resolve_tokenizer_path
from tallyroute.llm.toxicity import fit_toxicity
from tallyroute.runtime import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus's labelled documents and drop documents predicted to be toxic."""
    return fit_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    ).drop_toxic(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the row with the largest id."""
    return drop_exact_duplicates(docs, DigestIndex.scratch(spark))


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the row with the smallest id in each cluster."""
    return drop_near_duplicates(docs, JaccardSimilarity(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample, upsample and truncate documents so each source contributes exactly its target share of words."""
    return mix_documents(docs, MIXTURE, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into 2048-token sequences, returning each chunk's token ids and position."""
    return pack_documents(docs, resolve_tokenizer_path(TOKENIZER), END_ID)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order, materializing each stage's output to shared storage for the next to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
