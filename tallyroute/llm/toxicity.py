"""Toxicity classifier: logistic regression trained with FTRL-Proximal (McMahan et al., 2013).

Features are 64-bit hashes of unigrams, stems, bigrams and skip-grams. Training uses a bounded sample of the
labelled texts. Spark counts each feature by class and selects those associated with the label. FTRL then runs
in parallel on shards of the sample, and the optimizer states are averaged between passes.
L1 regularization keeps the model sparse, so it is broadcast and scoring takes one pass with no shuffle.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, desc, expr, pmod, xxhash64

from tallyroute.llm.documents import hash_sample, text_or_empty
from tallyroute.llm.saving import read_arrays, write_arrays
from tallyroute.llm.words import (
    Words,
    to_binary_array,
    extend_hash,
    hash_strings,
    lengths_to_offsets,
    split_batches_by_size,
)
from tallyroute.runtime import (
    materialize,
    materialize_with_metrics,
    get_shuffle_partitions,
)

# Distances between paired words: 1 gives bigrams, and 2 gives skip-grams.
PAIR_DISTANCES = (1, 2)
# A fixed-length prefix serves as a language-agnostic stem, so rare inflections share a feature.
STEM_LENGTH = 5

_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
_PREFILTER_BITS = 20


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Up to ``class_sample`` labelled texts per class are sampled by id hash and reweighted to the true class
    proportions. A feature qualifies if it occurs in at least two texts and its G statistic against the label is
    at least ``min_association``. Only the top ``max_features`` are selected, which bounds the model size.
    ``alpha`` and ``beta`` set the per-coordinate learning rates, and ``l1`` and ``l2`` the regularization strengths.
    """

    class_sample: int = 10_000
    min_association: float = 6.0
    max_features: int = 1 << 17
    shard_texts: int = 4_000
    passes: int = 4
    epochs_per_pass: int = 4
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.1

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute weights from the FTRL state with the proximal step. A weight is exactly zero if ``|z| <= l1``."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


def extract_hashed_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every feature occurrence, ignoring case and punctuation."""
    cleaned = [
        text.translate(_PUNCTUATION_TO_SPACE)
        for text in texts.fill_null("").cast(pa.binary()).to_pylist()
    ]
    words = Words.of(pa.array(cleaned, pa.binary()).view(pa.string()))
    is_non_ascii = pc.invert(pc.string_is_ascii(words.distinct))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.distinct.filter(is_non_ascii)), r"[\pP\p{Cf}]", ""
    )
    vocab = pc.replace_with_mask(words.distinct, is_non_ascii, normalized)
    rows = words.rows()
    unigrams = hash_strings(vocab)[words.codes]
    has_stem = (pc.utf8_length(vocab).to_numpy() >= STEM_LENGTH)[words.codes]
    # Invert the hash so a stem does not collide with an identical whole word.
    stems = ~hash_strings(pc.utf8_slice_codeunits(vocab, 0, STEM_LENGTH))[
        words.codes[has_stem]
    ]
    row_indices = [rows, rows[has_stem]]
    hashes = [unigrams, stems]
    for distance in PAIR_DISTANCES:
        same_row = rows[:-distance] == rows[distance:]
        row_indices.append(rows[distance:][same_row])
        hashes.append(
            extend_hash(
                unigrams[:-distance] + np.uint64(distance), unigrams[distance:]
            )[same_row]
        )
    return np.concatenate(row_indices), np.concatenate(hashes).view(np.int64)


class FeatureSpace:
    """Vectorizes texts against a fixed, sorted set of feature hashes."""

    def __init__(self, features: np.ndarray):
        self._features = pa.array(features)
        self._sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self._sieve[features & (len(self._sieve) - 1)] = True

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return log-scaled term frequencies in COO format (row, feature index, value), sorted by row."""
        rows, hashes = extract_hashed_features(texts)
        candidates = np.flatnonzero(self._sieve[hashes & (len(self._sieve) - 1)])
        indices = (
            pc.index_in(pa.array(hashes[candidates]), self._features)
            .fill_null(-1)
            .to_numpy()
        )
        pairs, counts = np.unique(
            (rows[candidates] << 32 | indices)[indices >= 0], return_counts=True
        )
        return pairs >> 32, pairs & 0xFFFFFFFF, 1 + np.log(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse linear model: the hashes of features with non-zero weight, their ``weights`` and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` in [0, 1] for each row, based only on its full text.

        Null or empty texts are scored from the bias alone. Ids may be null or duplicated.
        """
        return docs.select("doc_id", self._scorer(docs)("text").alias("score"))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring below ``threshold`` unchanged, preserving duplicates."""
        return docs.where(self._scorer(docs)("text") < threshold)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory."""
        write_arrays(
            spark, path, features=self.features, weights=self.weights, bias=[self.bias]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        arrays = read_arrays(spark, path)
        return cls(
            arrays["features"].to_numpy(),
            arrays["weights"].to_numpy(),
            arrays["bias"][0].as_py(),
        )

    def _scorer(self, docs: DataFrame):
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights, self.bias)
        )

        @arrow_udf("double")
        def toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, bias = broadcast_model.value
            feature_space = FeatureSpace(features)
            for texts in text_batches:
                margins = [np.empty(0)]
                for batch in split_batches_by_size([pa.record_batch({"text": texts})]):
                    rows, indices, values = feature_space.vectors(batch["text"])
                    margins.append(
                        bias + np.bincount(rows, weights[indices] * values, len(batch))
                    )
                yield pa.array(_sigmoid(np.concatenate(margins)))

        return toxicity


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on the documents listed in ``labels`` (``doc_id``, ``toxic`` as 0 or 1).

    Null labels and ids are ignored. Identical texts are deduplicated and treated as toxic if any label is toxic.
    If either class is missing, the model has no features and always predicts the smoothed fraction of toxic
    labels, which is 1/3 when there are no labels.
    """
    sample, sample_sizes, class_totals = _draw_stratified_sample(docs, labels, config)
    prior = math.log((class_totals[1] + 0.5) / (class_totals[0] + 1))
    if not all(sample_sizes):
        return ToxicityModel(np.empty(0, np.int64), np.empty(0), prior)
    features, scales = _select_features(sample, sample_sizes, config)
    examples = materialize(
        _encode_examples(
            sample, features, scales, math.ceil(sum(sample_sizes) / config.shard_texts)
        )
    )
    class_weights = (
        np.divide(class_totals, sample_sizes) * sum(sample_sizes) / sum(class_totals)
    )

    # The rows are FTRL's z and n accumulators, and the last column is the bias term.
    state = np.zeros((2, len(features) + 1))
    for seed in range(config.passes):
        state = _run_parameter_mixing_epoch(
            examples, state, prior, class_weights, config, seed
        )
    *weights, bias = config.weights(*state)
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(features[nonzero], (weights * scales)[nonzero], prior + bias)


def _draw_stratified_sample(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> tuple[DataFrame, list[int], list[int]]:
    """Return sampled (``text``, ``toxic``) rows and the class counts of the sample and of all labelled documents."""
    doc_labels = (
        labels.where("toxic IS NOT NULL")
        .groupBy("doc_id")
        .agg(expr("max(int(int(toxic) = 1)) AS toxic"))
    )
    count_exprs = {"clean": "count_if(toxic = 0)", "toxic": "count_if(toxic = 1)"}
    doc_labels, totals = materialize_with_metrics(
        doc_labels.join(docs.select("doc_id"), "doc_id", "left_semi"), **count_exprs
    )
    clean, toxic = (
        hash_sample(
            doc_labels.where(f"toxic = {label}"),
            xxhash64("doc_id"),
            config.class_sample,
            totals[name],
        )
        for label, name in enumerate(count_exprs)
    )
    sampled_docs = docs.select("doc_id", text_or_empty()).join(
        broadcast(clean.union(toxic)), "doc_id"
    )
    sample, sizes = materialize_with_metrics(
        sampled_docs.groupBy("text").agg(F.max("toxic").alias("toxic")), **count_exprs
    )
    return sample, [sizes["clean"], sizes["toxic"]], [totals["clean"], totals["toxic"]]


def _select_features(
    sample: DataFrame, sizes: list[int], config: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return their hashes and scales. More discriminative features get larger scales."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            rows, hashes = extract_hashed_features(batch["text"])
            features, indices = np.unique(hashes, return_inverse=True)
            pairs, _ = np.unique(rows << 32 | indices, return_counts=True)
            indices, is_toxic = (
                pairs & 0xFFFFFFFF,
                batch["toxic"].to_numpy()[pairs >> 32] == 1,
            )
            clean, toxic = (
                np.bincount(indices[mask], minlength=len(features))
                for mask in (~is_toxic, is_toxic)
            )
            yield pa.record_batch({"feature": features, "clean": clean, "toxic": toxic})

    total, doc_freq = sum(sizes), "(clean + toxic)"
    contingency = [
        (observed, f"{marginal} * {size / total}D")
        for name, size in zip(("clean", "toxic"), sizes)
        for observed, marginal in (
            (name, doc_freq),
            (f"({size} - {name})", f"({total} - {doc_freq})"),
        )
    ]
    terms = (
        f"if({observed} > 0, {observed} * ln({observed} / ({expected})), 0)"
        for observed, expected in contingency
    )
    selected = (
        sample.mapInArrow(count_doc_frequencies, "feature long, clean long, toxic long")
        .groupBy("feature")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .withColumn("association", expr(f"2 * ({' + '.join(terms)})"))
        .where(f"{doc_freq} >= 2 AND association >= {config.min_association}")
        .orderBy(desc("association"), "feature")
        .limit(config.max_features)
        .toArrow()
        .sort_by("feature")
    )
    # Apply the same additive smoothing to both class rates, equivalent to one text of the minority class.
    clean, toxic = (
        selected[name].to_numpy() / size + 1 / min(sizes)
        for name, size in zip(("clean", "toxic"), sizes)
    )
    return selected["feature"].to_numpy(), np.log(toxic / clean) ** 2 / 2


def _encode_examples(
    sample: DataFrame, features: np.ndarray, scales: np.ndarray, num_shards: int
) -> DataFrame:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_space = FeatureSpace(features)
        for batch in split_batches_by_size(batches):
            rows, indices, values = feature_space.vectors(batch["text"])
            offsets = lengths_to_offsets(np.bincount(rows, minlength=len(batch)))
            encoded = batch.select(["draw", "toxic"]).append_column(
                "numbers", to_binary_array(indices, offsets)
            )
            yield encoded.append_column(
                "values", to_binary_array(values * scales[indices], offsets)
            )

    hashed_sample = sample.selectExpr("xxhash64(text) AS draw", "toxic", "text")
    examples = hashed_sample.mapInArrow(
        encode, "draw long, toxic int, numbers binary, values binary"
    )
    return examples.withColumn("shard", pmod("draw", num_shards))


def _run_parameter_mixing_epoch(
    examples: DataFrame,
    state: np.ndarray,
    prior: float,
    class_weights: np.ndarray,
    config: TrainingConfig,
    seed: int,
) -> np.ndarray:
    """Run FTRL on each shard starting from ``state``, and return the mean of the resulting states."""

    def train_shard(shard: pa.Table) -> pa.Table:
        z, n = local_state = state.copy()
        rows = [
            (
                np.append(np.frombuffer(row["numbers"], np.int64), len(z) - 1),
                np.append(np.frombuffer(row["values"]), 1.0),
                row["toxic"],
            )
            for row in shard.sort_by("draw").to_pylist()
        ]
        for i in np.random.RandomState(seed).permutation(
            len(rows) * config.epochs_per_pass
        ):
            indices, values, label = rows[i % len(rows)]
            old_n = n[indices]
            weights = config.weights(z[indices], old_n)
            gradient = (
                class_weights[label]
                * (_sigmoid(prior + weights @ values) - label)
                * values
            )
            n[indices] = new_n = old_n + gradient**2
            z[indices] += (
                gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / config.alpha * weights
            )
        return pa.table({"shard": shard["shard"][:1], "state": [local_state.tobytes()]})

    partitioned = examples.repartition(
        get_shuffle_partitions(examples.sparkSession), "shard"
    )
    shard_states = sorted(
        partitioned.groupBy("shard")
        .applyInArrow(train_shard, "shard long, state binary")
        .collect()
    )
    return np.mean(
        [np.frombuffer(row.state).reshape(state.shape) for row in shard_states], axis=0
    )


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)
