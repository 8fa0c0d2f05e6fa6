"""Small synthetic text corpora for tests."""

import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key others digest node kept size draw cut epochs ids part start lines count score shard".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_df(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that expose collisions with internal column names."""
    return spark.createDataFrame(list(rows), schema).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def random_words(seed: int, length: int, vocab_size: int = 5000) -> list[str]:
    return [
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocab_size), k=length)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER))


LONG_TEXT = " ".join(random_words(0, 150_000))
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r"),
    (903, "Über\u00a0ALLES 😀 \x1c\x00 İ"),
    (904, "said twice"),
    (904, "said twice"),
    (None, "without an id"),
    (905, LONG_TEXT),
]
