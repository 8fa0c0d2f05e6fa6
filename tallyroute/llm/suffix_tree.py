"""A word-level language model based on a probabilistic suffix tree (Ron, Singer and Tishby, 1996).

Spark computes exact counts of all training words, then of n-grams of every length, partitioned by branch. An
n-gram is kept if it occurs at least ``min_count`` times, regardless of corpus size. Words below that count share
a single symbol, whose probability is split among them by their individual counts. A context is retained if its
next-token distribution diverges significantly from that of its suffix. Each token is scored using the longest
retained context that is a suffix of its history.

The vocabulary and the tree grow with the corpus, so both remain DataFrames. Common words and n-grams are broadcast,
and the rest are joined. Each n-gram stores a score delta relative to its suffix, so a document's score is a sum
over its n-grams, whether they are broadcast or joined.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import groupby, starmap
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, monotonically_increasing_id

from tallyroute.llm.parcels import (
    PARCEL_COLUMNS,
    ShuffleBlockCodec,
    batch_by_row_count,
    map_block_groups,
    choose_num_groups,
    choose_int_dtype,
)
from tallyroute.llm.saving import read_arrays, write_arrays
from tallyroute.llm.string_counts import Trunk, count_ngrams
from tallyroute.llm.symbol_strings import (
    ABSENT,
    END,
    FIRST_WORD,
    RARE,
    START,
    Sieve,
    StringIndex,
    select_at_length,
    hash_branches,
    key_column_names,
    ngram_lengths,
    iter_symbol_batches,
    sliding_windows,
)
from tallyroute.llm.tree_states import (
    BROADCAST,
    JOINED,
    TreeGrowthConfig,
    grow_tree,
    build_tree_codec,
)
from tallyroute.llm.vocabulary import word_counts
from tallyroute.llm.words import (
    Words,
    to_binary_array,
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    split_batches_by_size,
)
from tallyroute.operators.numbering import number_rows
from tallyroute.runtime import broadcast_object, materialize, materialize_and_clean_up

# Minimum share of the training tokens for a common word. There are at most 1 / COMMON_SHARE such words.
COMMON_SHARE = 5e-7
FIRST_UNCOMMON = FIRST_WORD + math.ceil(1 / COMMON_SHARE)

_SLICE_BYTES = 4 << 20
_COMPACT = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
# Shuffle blocks are already compressed.
_PACKED = {"compression": "none", "parquet.enable.dictionary": "false"}
# The ``turn`` value for blocks of precomputed results that are shuffled alongside lookup requests.
_ANSWERED = 2


@dataclass(frozen=True)
class NgramLevel:
    """The common n-grams of one length. Each is a context from the previous level followed by one symbol.

    ``keys`` identify n-grams by context and suffix. ``chances`` holds the conditional probability of the last symbol
    given the context. An n-gram that is a state (a retained context) adds its ``backoffs`` weight to the log10
    probability of any next symbol, and is ``steps`` words longer than the next shorter state. ``lifts`` holds the
    score delta for the n-gram's own last symbol, on top of its context's backoff weight.
    """

    keys: np.ndarray
    chances: np.ndarray
    lifts: np.ndarray
    backoffs: np.ndarray
    steps: np.ndarray

    def longer_keys(
        self, places: np.ndarray, ngram_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return end positions and keys of next-level candidates, given this level's n-grams ending at ``places``."""
        pair_starts = np.flatnonzero(np.diff(places) == 1)
        return places[1:].take(pair_starts), ngram_ids.take(pair_starts) * len(
            self.keys
        ) + ngram_ids[1:].take(pair_starts)


@dataclass(frozen=True)
class SuffixTree:
    """The tree's broadcast part: common ``words`` by descending ``word_counts``, END count (``ends``) and levels."""

    words: pa.Array
    word_counts: np.ndarray
    ends: int
    levels: tuple[NgramLevel, ...] = ()

    def ranks(self, words: Words) -> np.ndarray:
        """Return each word's frequency rank among the common words, or ABSENT."""
        return (
            pc.index_in(words.distinct, self.words)
            .fill_null(ABSENT)
            .to_numpy()[words.codes]
        )

    def symbols(self, words: Words, ranks: np.ndarray) -> np.ndarray:
        """Encode documents into one array, each as START, its words, END and an ABSENT separator no n-gram spans.

        Uncommon words are encoded as RARE until they are resolved against the vocabulary.
        """
        offsets = lengths_to_offsets(words.counts + 3)
        symbols = np.full(offsets[-1], ABSENT)
        symbols[offsets[:-1]], symbols[offsets[1:] - 2] = START, END
        symbols[np.arange(len(ranks)) + 3 * words.rows() + 1] = np.where(
            ranks != ABSENT, ranks + FIRST_WORD, RARE
        )
        return symbols

    def walk(self, symbols: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the end positions and IDs of the matching n-grams at each level."""
        positions = np.flatnonzero((symbols != ABSENT) & (symbols < FIRST_UNCOMMON))
        matches = [(positions, symbols.take(positions).astype(np.int64))]
        for prev_level, index in zip(self.levels, self._indexes):
            positions, keys = prev_level.longer_keys(*matches[-1])
            ngram_ids = index.get_indexer(keys)
            matched_indices = np.flatnonzero(ngram_ids != ABSENT)
            matches.append(
                (positions.take(matched_indices), ngram_ids.take(matched_indices))
            )
        return matches

    def depths(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the length of each n-gram's longest suffix in the broadcast tree."""
        padded = np.column_stack(
            [np.full(ngrams.shape[1], ABSENT, ngrams.dtype), *ngrams[::-1]]
        )
        lengths = np.zeros(padded.size, np.int16)
        for length, (positions, _) in enumerate(self.walk(padded.ravel()), 1):
            lengths[positions] = length
        return lengths[len(ngrams) :: len(ngrams) + 1]

    def gains(self, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the common n-grams' contributions to log10 probability and context length at each position.

        The third array holds the length of the longest common n-gram ending at each position.
        """
        longest_ids = np.full(len(symbols) + 1, ABSENT)
        level_offsets = lengths_to_offsets([len(level.keys) for level in self.levels])
        prev_ids = longest_ids[:-1]
        current_ids = longest_ids[1:]
        for offset, (positions, ngram_ids) in zip(level_offsets, self.walk(symbols)):
            current_ids[positions] = offset + ngram_ids
        lifts, backoffs, steps, lengths = self._suffix_sums
        return (
            lifts.take(current_ids) + backoffs.take(prev_ids),
            steps.take(prev_ids),
            lengths.take(current_ids),
        )

    def extend(self, ngrams: pa.Table) -> "SuffixTree":
        """Return a tree with ``ngrams`` as a new level. Their contexts and suffixes must be in the deepest level."""
        length = len(self.levels) + 1
        keys = np.arange(len(ngrams))
        ngrams = ngrams.sort_by("s0")
        if self.levels:
            columns = [
                ngrams[name].to_numpy() for name in reversed(key_column_names(length))
            ]
            symbols = np.column_stack([*columns, np.full(len(ngrams), ABSENT)]).ravel()
            _, keys = self.levels[-1].longer_keys(*self.walk(symbols)[-1])
        level = NgramLevel(
            keys,
            *(
                ngrams[name].to_numpy()
                for name in ("chance", "lift", "backoff", "step")
            ),
        )
        return replace(self, levels=(*self.levels, level))

    @cached_property
    def _indexes(self) -> list[pd.Index]:
        return [pd.Index(level.keys) for level in self.levels[1:]]

    @cached_property
    def _suffix_sums(self) -> tuple[np.ndarray, ...]:
        """Each n-gram's lifts, backoffs and steps summed over its suffixes, and its length, with levels concatenated."""
        sums = []
        for level in self.levels:
            level_values = np.array(
                [level.lifts, level.backoffs, level.steps, np.ones(len(level.keys))]
            )
            sums.append(
                level_values + sums[-1].take(level.keys % sums[-1].shape[1], axis=1)
                if sums
                else level_values
            )
        # Append zeros so that indexing with ABSENT (-1) returns 0.
        lifts, backoffs, steps, lengths = np.hstack([*sums, np.zeros((4, 1))])
        return lifts, backoffs, steps.astype(np.int16), lengths.astype(np.int16)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the broadcast tree, blocks of the remaining n-grams (``strings``), the vocabulary and totals.

    If trained on a subset of ``corpus``, ``encoded`` caches every row of that corpus. Neither field is saved.
    """

    tree: SuffixTree
    strings: DataFrame
    vocabulary: DataFrame
    tokens: int
    types: int
    corpus: DataFrame | None = None
    encoded: DataFrame | None = None

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Score each input row, tokenized as its words plus an END token. A null or empty text is just END.

        Columns: ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``
        (log10 probability at the root, an add-one unigram model), ``score`` (log10 probability under the tree) and
        ``mean_context`` (mean context length in words). IDs may be null or duplicated.
        """
        if docs_df is self.corpus:
            return materialize_and_clean_up(
                docs_df.sparkSession, lambda: self._score(self.encoded)
            )
        return materialize_and_clean_up(
            docs_df.sparkSession,
            lambda: self._score(_encode_documents(docs_df, self.tree, self.vocabulary)),
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory. Totals are written last, so an interrupted save cannot be loaded."""
        spark = self.vocabulary.sparkSession
        tree = self.tree
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.strings.write.parquet(f"{path}/strings")
        for depth, level in enumerate(tree.levels):
            write_arrays(spark, f"{path}/level-{depth}", **vars(level))
        totals = [self.tokens, self.types, tree.ends, len(tree.levels)]
        write_arrays(
            spark,
            f"{path}/tree",
            words=tree.words,
            word_counts=tree.word_counts,
            totals=totals,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        tree_arrays = read_arrays(spark, f"{path}/tree")
        ngrams_df, vocabulary_df = (
            spark.read.parquet(f"{path}/{name}") for name in ("strings", "vocabulary")
        )
        num_tokens, vocabulary_size, num_docs, num_levels = tree_arrays[
            "totals"
        ].to_pylist()
        levels = tuple(
            NgramLevel(
                **{
                    name: np.asarray(values)
                    for name, values in read_arrays(
                        spark, f"{path}/level-{depth}"
                    ).items()
                }
            )
            for depth in range(num_levels)
        )
        tree = SuffixTree(
            tree_arrays["words"],
            tree_arrays["word_counts"].to_numpy(),
            num_docs,
            levels,
        )
        return cls(tree, ngrams_df, vocabulary_df, num_tokens, vocabulary_size)

    def _score(self, encoded_df: DataFrame) -> DataFrame:
        base_score_expr = f"logs - n_tokens * log10({self.tokens + self.types + 1})"
        return encoded_df.join(self._gains(encoded_df), "row").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known",
            f"{self.tokens}L AS train_tokens",
            f"{base_score_expr} AS base_score",
            f"{base_score_expr} + gain AS score",
            "depths / n_tokens AS mean_context",
        )

    def _gains(self, encoded_df: DataFrame) -> DataFrame:
        """Sum n-gram contributions per document. One pass scores common n-grams and emits lookups for the rest.

        All joined n-grams ending at a position share the branch of the shortest uncommon n-gram ending there, so
        each position queries only one group. Common n-grams, the hot keys, are never used as branch keys.
        """
        spark = encoded_df.sparkSession
        max_length = len(self.tree.levels)
        symbol_dtype = _choose_symbol_dtype(self.vocabulary)
        num_ngrams = _sum_column(self.strings, "rows")
        num_tokens = _sum_column(encoded_df, "n_tokens")
        tree_codec = build_tree_codec(symbol_dtype, max_length)
        num_groups = choose_num_groups(spark, num_ngrams + num_tokens)
        entry_codec = ShuffleBlockCodec(
            [float, np.int16, *[symbol_dtype] * max_length], num_groups
        )
        request_codec = ShuffleBlockCodec(
            [np.int64, *[symbol_dtype] * max_length], num_groups, turn=1
        )
        result_codec = ShuffleBlockCodec(
            [np.int64, float, np.int64], choose_num_groups(spark, num_tokens / 4)
        )
        get_tree = broadcast_object(
            spark, replace(self.tree, words=None, word_counts=None)
        )

        def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            tree = get_tree()
            for _, lifts, backoffs, steps, *ngrams in tree_codec.read(batches):
                ngrams = np.stack(ngrams)
                yield hash_branches(ngrams, tree.depths(ngrams))[1], [
                    lifts + backoffs,
                    steps,
                    *ngrams,
                ]

        branch_filter = Sieve.of(
            self.strings,
            num_ngrams,
            lambda batches: (hashes for hashes, _ in iter_entries(batches)),
        )
        get_branch_filter = broadcast_object(spark, branch_filter)

        def scan_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            tree = get_tree()
            bloom_filter = get_branch_filter()
            for batch, symbols, offsets in iter_symbol_batches(batches):
                # Copy the row IDs, since a view would keep the whole batch in memory.
                row_ids, ngrams = batch["row"].to_numpy().copy(), sliding_windows(
                    symbols, max_length
                )
                *gains, lengths = tree.gains(symbols)
                in_branch, hashes = hash_branches(ngrams, lengths)
                positions = np.flatnonzero(in_branch & bloom_filter.passes(hashes))
                requests = [
                    column.take(positions)
                    for column in (np.repeat(row_ids, np.diff(offsets)), *ngrams)
                ]
                partial_sums = [
                    row_ids,
                    *(np.add.reduceat(values, offsets[:-1]) for values in gains),
                ]
                yield len(positions) + len(row_ids), (
                    hashes.take(positions),
                    requests,
                ), (_row_partition_keys(row_ids), partial_sums)

        def pack_requests_and_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batch_by_row_count(scan_documents(batches), itemgetter(0)):
                _, requests, partial_sums = zip(*chunk)
                yield from request_codec.pack(requests)
                yield from ShuffleBlockCodec(
                    result_codec.types, num_groups, _ANSWERED
                ).pack(partial_sums)

        def aggregate_results(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
            for row_ids, *values in result_codec.stream(blocks):
                encoded_ids = pa.array(row_ids).dictionary_encode()
                gain, depths = (
                    np.bincount(encoded_ids.indices.to_numpy(), column)
                    for column in values
                )
                yield pa.record_batch(
                    {"row": encoded_ids.dictionary, "gain": gain, "depths": depths}
                )

        entries_df = self.strings.mapInArrow(
            lambda batches: entry_codec.pack(iter_entries(batches)), PARCEL_COLUMNS
        )
        requests_df = encoded_df.select("row", "symbols", "patches").mapInArrow(
            pack_requests_and_sums, PARCEL_COLUMNS
        )
        results_df = _lookup_by_group(
            entries_df.union(requests_df),
            entry_codec,
            request_codec,
            result_codec,
            _BranchGainTable,
        )
        return _sum_by_row(
            map_block_groups(
                results_df, aggregate_results, "row long, gain double, depths double"
            )
        )


class _BranchGainTable:
    """Lookup table for the joined n-grams of a set of branches. Values of duplicate n-grams are summed."""

    def __init__(self, gains: np.ndarray, steps: np.ndarray, *symbols: np.ndarray):
        ngrams = np.stack(symbols)
        self._index = StringIndex.of(ngrams)
        ngram_ids = select_at_length(
            self._index.suffixes(ngrams), ngram_lengths(ngrams)
        )
        # Leave a trailing zero so that indexing with ABSENT (-1) returns 0.
        self._values = [
            np.bincount(ngram_ids, values, len(ngram_ids) + 1)
            for values in (gains, steps)
        ]

    def __call__(self, rows: np.ndarray, *symbols: np.ndarray) -> list[np.ndarray]:
        """Look up the n-grams' suffixes and return row IDs with summed gains and steps, omitting all-zero results."""
        suffix_ids = self._index.suffixes(np.stack(symbols))
        row_starts = np.flatnonzero(np.diff(rows, prepend=-1) != 0)
        gains, steps = (
            np.add.reduceat(
                sum(values[ngram_ids] for ngram_ids in suffix_ids), row_starts
            )
            for values in self._values
        )
        nonzero_indices = np.flatnonzero((gains != 0) | (steps > 0))
        return [
            rows[row_starts[nonzero_indices]],
            gains[nonzero_indices],
            steps[nonzero_indices],
        ]


class _VocabularyShard:
    """Lookup table for one vocabulary shard. Unmatched words map to RARE with a count of 0."""

    def __init__(self, symbols: np.ndarray, counts: np.ndarray, words: pa.Array):
        self._symbols = np.append(symbols, RARE)
        self._counts = np.append(counts, 0)
        self._words = words

    def __call__(
        self, rows: np.ndarray, places: np.ndarray, words: pa.Array
    ) -> list[np.ndarray]:
        word_indices = pc.index_in(words, self._words).fill_null(ABSENT).to_numpy()
        return [rows, places, self._symbols[word_indices], self._counts[word_indices]]


def fit_language_model(
    docs_df: DataFrame,
    config: TreeGrowthConfig = TreeGrowthConfig(),
    learn_from: Column | None = None,
) -> LanguageModel:
    """Fit a model on full documents, without deduplicating. With no training data, every token has probability 1.

    If ``learn_from`` is given, train on ``docs_df.where(learn_from)``. All rows are then encoded and kept in scratch
    storage, so calling ``score(docs_df)`` on the same DataFrame does not read and encode them again.
    """
    spark = docs_df.sparkSession
    training_df = docs_df if learn_from is None else docs_df.where(learn_from)
    symbol_expr = expr(f"if(count >= {config.min_count}, symbol, {RARE})")
    vocabulary_df = materialize_and_clean_up(
        spark,
        lambda: number_rows(
            word_counts(training_df), "symbol", FIRST_UNCOMMON
        ).withColumn("symbol", symbol_expr),
        _COMPACT,
    )
    is_rare = f"symbol = {RARE}"
    num_words, num_distinct_words, num_rare_words, num_distinct_rare = (
        vocabulary_df.selectExpr(
            "zeroifnull(sum(count))",
            "count(*)",
            f"zeroifnull(sum(if({is_rare}, count, 0)))",
            f"count_if({is_rare})",
        ).first()
    )
    num_docs = training_df.count()
    num_tokens = num_words + num_docs
    vocabulary_size = num_distinct_words + (num_docs > 0)

    is_common = col("count") >= max(
        config.min_count, math.ceil(COMMON_SHARE * num_tokens)
    )
    common_words = (
        vocabulary_df.where(is_common)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    tree = SuffixTree(
        common_words["word"].combine_chunks(),
        common_words["count"].to_numpy(),
        num_docs,
    )
    max_length = config.max_context + 1
    symbol_dtype = _choose_symbol_dtype(vocabulary_df)

    def compute_unigram_probs(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
        # RARE gets the add-one smoothing mass of every rare word, plus that of one unseen word.
        return (counts + 1 + num_distinct_rare * (symbols == RARE)) / (
            num_tokens + vocabulary_size + 1
        )

    # A broadcast n-gram contains only common words, and its context and suffix are also broadcast.
    min_broadcast_count = math.ceil(
        max(config.broadcast_share, COMMON_SHARE) * num_tokens
    )

    def is_broadcast(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return np.where(
            ngram_lengths(ngrams) == 1,
            ngrams[0] < FIRST_UNCOMMON,
            counts >= min_broadcast_count,
        )

    corpus_df, encoded_corpus_df = (
        (None, None)
        if learn_from is None
        else (docs_df, _encode_documents(docs_df, tree, vocabulary_df, learn_from))
    )

    def build_tree_ngrams() -> DataFrame:
        encoded_df = (
            _encode_documents(docs_df, tree, vocabulary_df)
            if encoded_corpus_df is None
            else encoded_corpus_df.where("marked")
        )
        encoded_df = encoded_df.select("symbols", "patches")
        trunk = Trunk.of(encoded_df, num_tokens, max_length, symbol_dtype)
        counts_df = materialize(
            count_ngrams(encoded_df, trunk, config.min_count), _PACKED
        )
        return grow_tree(counts_df, trunk, compute_unigram_probs, config, is_broadcast)

    ngrams_df = materialize_and_clean_up(spark, build_tree_ngrams, _PACKED)
    broadcast_columns = build_tree_codec(symbol_dtype, max_length).unpack(
        ngrams_df.where(col("group") == BROADCAST).collect()
    )
    counts = np.concatenate([[num_docs, num_docs, num_rare_words], tree.word_counts])
    tree = _with_levels(
        tree, compute_unigram_probs(np.arange(len(counts)), counts), broadcast_columns
    )
    return LanguageModel(
        tree,
        ngrams_df.where(col("group") == JOINED),
        vocabulary_df,
        num_tokens,
        vocabulary_size,
        corpus_df,
        encoded_corpus_df,
    )


def _with_levels(
    tree: SuffixTree, unigram_probs: np.ndarray, broadcast_columns: list[np.ndarray]
) -> SuffixTree:
    """Build the tree's levels from the common symbols' unigram probabilities and the broadcast n-gram columns."""
    value_columns = ["chance", "lift", "backoff", "step"]
    zeros = np.zeros(len(unigram_probs))
    key_columns = key_column_names(len(broadcast_columns) - len(value_columns))
    lengths = ngram_lengths(broadcast_columns[len(value_columns) :])
    common_ngrams = pa.table(broadcast_columns, [*value_columns, *key_columns])
    unigrams = pa.table(
        [unigram_probs, zeros, zeros, zeros.astype(np.int16), np.arange(len(zeros))],
        [*value_columns, "s0"],
    )
    for length in range(1, len(key_columns) + 1):
        rows = common_ngrams.filter(lengths == length)
        rows = (
            pa.concat_tables([unigrams, rows], promote_options="permissive")
            if length == 1
            else rows
        )
        aggregated = rows.group_by(key_columns[:length], use_threads=False).aggregate(
            [(name, "sum") for name in value_columns]
        )
        tree = tree.extend(
            aggregated.rename_columns({f"{name}_sum": name for name in value_columns})
        )
    return tree


def _sum_column(rows: DataFrame, column: str) -> int:
    return rows.selectExpr(f"zeroifnull(sum({column}))").first()[0]


def _choose_symbol_dtype(vocabulary_df: DataFrame) -> DTypeLike:
    return choose_int_dtype(
        vocabulary_df.selectExpr("zeroifnull(max(symbol))").first()[0]
    )


def _encode_documents(
    docs_df: DataFrame,
    tree: SuffixTree,
    vocabulary_df: DataFrame,
    mark_condition: Column | bool = False,
) -> DataFrame:
    """Encode each document for ``iter_symbol_batches``, with its ``row`` ID, ``doc_id`` and unigram totals.

    The ``marked`` column flags rows that satisfy ``mark_condition``.
    """
    get_tree = broadcast_object(docs_df.sparkSession, replace(tree, levels=()))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        broadcast_tree = get_tree()
        common_log_counts = np.log10(np.append(broadcast_tree.word_counts, 0) + 1)
        for batch in split_batches_by_size(batches, size=_SLICE_BYTES):
            words = Words.of(batch["text"])
            ranks = broadcast_tree.ranks(words)
            row_indices = words.rows()
            uncommon_positions = np.flatnonzero(ranks == ABSENT)
            n_uncommon = np.bincount(
                row_indices[uncommon_positions], minlength=len(batch)
            )
            uncommon_words = words.distinct.take(words.codes[uncommon_positions])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "marked": batch["marked"],
                    "n_tokens": words.counts + 1,
                    "known": words.counts - n_uncommon + int(broadcast_tree.ends > 0),
                    "logs": np.bincount(
                        row_indices, common_log_counts[ranks], len(batch)
                    )
                    + np.log10(broadcast_tree.ends + 1),
                    "symbols": to_binary_array(
                        broadcast_tree.symbols(words, ranks).astype(np.int32),
                        lengths_to_offsets(words.counts + 3),
                    ),
                    "n_uncommon": n_uncommon,
                    "uncommon": pc.binary_join(
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(n_uncommon), uncommon_words
                        ),
                        " ",
                    ),
                }
            )

    def encode_and_join_uncommon() -> DataFrame:
        schema = """doc_id long, marked boolean, n_tokens long, known long, logs double, symbols binary,
            n_uncommon long, uncommon string"""
        texts_df = docs_df.select(
            expr("bigint(doc_id) AS doc_id"),
            lit(mark_condition).alias("marked"),
            "text",
        )
        texts_df = texts_df.mapInArrow(encode_partition, schema)
        texts_df = materialize(
            texts_df.withColumn("row", monotonically_increasing_id()), _COMPACT
        )
        return texts_df.join(
            _resolve_uncommon_words(texts_df, vocabulary_df).hint("shuffle_hash"),
            "row",
            "left",
        ).selectExpr(
            "row",
            "doc_id",
            "marked",
            "n_tokens",
            "known + zeroifnull(more_known) AS n_known",
            "logs + zeroifnull(more_logs) AS logs",
            "symbols",
            "patches",
        )

    return materialize_and_clean_up(
        docs_df.sparkSession, encode_and_join_uncommon, _COMPACT
    )


def _resolve_uncommon_words(
    encoded_df: DataFrame, vocabulary_df: DataFrame
) -> DataFrame:
    """For each ``row`` with uncommon words, return their symbols in order and their share of its unigram totals."""
    num_groups = choose_num_groups(
        encoded_df.sparkSession,
        2 * (vocabulary_df.count() + _sum_column(encoded_df, "n_uncommon")),
    )
    entry_codec = ShuffleBlockCodec([np.int64, np.int64], num_groups, with_text=True)
    request_codec = ShuffleBlockCodec(
        [np.int64, np.int32], num_groups, turn=1, with_text=True
    )
    result_codec = ShuffleBlockCodec(
        [*request_codec.types, *entry_codec.types], num_groups
    )

    def iter_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield hash_strings(batch["word"]), [
                batch["symbol"].to_numpy(),
                batch["count"].to_numpy(),
                batch["word"],
            ]

    def iter_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in split_batches_by_size(batches, "uncommon"):
            words = pc.split_pattern(batch["uncommon"], " ").flatten()
            n_uncommon = batch["n_uncommon"].to_numpy()
            positions = np.arange(len(words)) - np.repeat(
                lengths_to_offsets(n_uncommon)[:-1], n_uncommon
            )
            yield hash_strings(words), [
                np.repeat(batch["row"].to_numpy(), n_uncommon),
                positions,
                words,
            ]

    def assemble_patches(blocks: Iterator[dict]) -> Iterator[pa.RecordBatch]:
        row_ids, positions, symbols, counts = result_codec.unpack(blocks)
        encoded_ids = pa.array(row_ids).dictionary_encode()
        patches = np.empty_like(symbols)
        row_indices = encoded_ids.indices.to_numpy()
        offsets = lengths_to_offsets(np.bincount(row_indices))
        patches[offsets[row_indices] + positions] = symbols
        yield pa.record_batch(
            {
                "row": encoded_ids.dictionary,
                "more_known": np.bincount(row_indices, counts > 0).astype(np.int64),
                "more_logs": np.bincount(row_indices, np.log10(counts + 1)),
                "patches": to_binary_array(patches, offsets),
            }
        )

    entries_df = vocabulary_df.mapInArrow(
        lambda batches: entry_codec.pack(iter_entries(batches)), PARCEL_COLUMNS
    )
    unresolved_df = encoded_df.where("n_uncommon > 0").select(
        "row", "n_uncommon", "uncommon"
    )
    requests_df = unresolved_df.mapInArrow(
        lambda batches: request_codec.pack(iter_requests(batches)), PARCEL_COLUMNS
    )
    results_df = _lookup_by_group(
        entries_df.union(requests_df),
        entry_codec,
        request_codec,
        result_codec,
        _VocabularyShard,
    )
    return map_block_groups(
        results_df,
        assemble_patches,
        "row long, more_known long, more_logs double, patches binary",
    )


def _lookup_by_group(
    blocks_df: DataFrame,
    entry_codec: ShuffleBlockCodec,
    request_codec: ShuffleBlockCodec,
    result_codec: ShuffleBlockCodec,
    build_table: Callable,
) -> DataFrame:
    """Build a table from each group's entries and probe it with the requests. Group results by their first column."""

    def probe_group(blocks: Iterator[dict]) -> Iterator[tuple]:
        table = build_table(*entry_codec.unpack([]))
        for phase, phase_blocks in groupby(blocks, itemgetter("turn")):
            if phase == entry_codec.turn:
                table = build_table(*entry_codec.unpack(phase_blocks))
                continue
            results = (
                result_codec.stream(phase_blocks)
                if phase == _ANSWERED
                else starmap(table, request_codec.stream(phase_blocks))
            )
            for row_ids, *values in results:
                yield _row_partition_keys(row_ids), [row_ids, *values]

    return map_block_groups(
        blocks_df, lambda blocks: result_codec.pack(probe_group(blocks)), PARCEL_COLUMNS
    )


def _row_partition_keys(rows: np.ndarray) -> np.ndarray:
    """Hash row IDs to partition keys, colocating adjacent rows to reduce shuffle block size."""
    return extend_hash((rows >> 4).view(np.uint64), np.uint64(0))


def _sum_by_row(parts: DataFrame) -> DataFrame:
    return parts.groupBy("row").agg(
        *(F.sum(name).alias(name) for name in ("gain", "depths"))
    )
