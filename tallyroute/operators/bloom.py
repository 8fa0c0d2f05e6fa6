"""A blocked Bloom filter stored as a table, so that it can scale beyond a single machine.

Each key sets a few bits within one 64-bit word. The filter is built with a ``bit_or`` aggregation and
probed with a join on the word index.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Sixteen bits per key with six hashes gives a false positive rate of about 0.4%.
BITS_PER_KEY = 16
NUM_HASHES = 6
# Size cap for a broadcast filter. Adding keys beyond its capacity only raises the false positive rate.
MAX_BROADCAST_WORDS = 1 << 20


def _word_and_mask(key: str, num_words: int) -> list[str]:
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64(1, {key}), {6 * i}) & 63))"
        for i in range(NUM_HASHES)
    )
    return [
        f"pmod(xxhash64({key}), {num_words}) AS word",
        f"{' | '.join(bit_exprs)} AS mask",
    ]


def _required_words(num_keys: int) -> int:
    return num_keys * BITS_PER_KEY // 64 + 1


def _set_bits(df: DataFrame, key: str, num_words: int) -> DataFrame:
    return (
        df.selectExpr(*_word_and_mask(key, num_words))
        .groupBy("word")
        .agg(expr("bit_or(mask) AS bits"))
    )


def _test_bits(
    df: DataFrame, key: str, bitset: DataFrame, num_words: int, output_col: str
) -> DataFrame:
    probes = df.selectExpr("*", *_word_and_mask(key, num_words))
    return probes.join(bitset, "word", "left").selectExpr(
        *df.columns, f"(bits & mask) <=> mask AS {output_col}"
    )


def build_bloom_filter(df: DataFrame, key: str) -> DataFrame:
    """Build a Bloom filter on ``key`` as (``word``, ``bits``, ``words``), where ``words`` is the filter size."""
    num_words = _required_words(df.count())
    return _set_bits(df, key, num_words).selectExpr("*", f"{num_words}L AS words")


def probe_bloom_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add the boolean ``output_col``, which is false only for keys that are definitely not in the filter."""
    size_row = bloom_filter.select("words").first()
    return _test_bits(
        df, key, bloom_filter, size_row.words if size_row else 1, output_col
    )


def bloom_prefilter(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys are in ``keys_df`` (null-safe), plus false positives, without shuffling ``df``.

    Use this to prune a large table before an exact join. ``keys_df`` should be materialized, with matching key types.
    """
    key_sql = ", ".join(keys)
    num_words = min(_required_words(keys_df.count()), MAX_BROADCAST_WORDS)
    bitset = broadcast(
        _set_bits(keys_df, key_sql, num_words).withColumnRenamed("word", "set_word")
    )
    probes = df.selectExpr("*", *_word_and_mask(key_sql, num_words))
    return probes.join(
        bitset, expr("word = set_word AND (bits & mask) = mask"), "left_semi"
    ).select(*df.columns)
