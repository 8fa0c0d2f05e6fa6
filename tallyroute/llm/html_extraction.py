"""Main text extraction for web pages.

Gradient-boosted trees predict the log odds that each DOM node is, or contains, main text. Decoding then picks the
most likely labelling in which no node is kept under a dropped ancestor. The model is trained on a bounded sample
of pages, using nodes that semantic markup labels unambiguously and synthetic layouts built from the pages' words.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyroute.llm.boosting import BoostedTrees, fit_boosted_trees
from tallyroute.llm.documents import hash_sample
from tallyroute.llm.dom import TAG_BITS, Nodes
from tallyroute.llm.node_features import BOILERPLATE_BITS, compute_node_features
from tallyroute.llm.page_layouts import MAIN_TEXT_MARKER, LayoutSampler
from tallyroute.llm.saving import read_arrays, write_arrays
from tallyroute.llm.words import split_batches_by_size

_TRAINING_TASKS = 8


@dataclass(frozen=True)
class SamplingConfig:
    """Training set limits: the number of real ``pages``, synthetic ``layouts`` and total ``nodes``."""

    pages: int = 240
    layouts: int = 1200
    nodes: int = 120_000


def fit_extractor(
    pages: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> BoostedTrees:
    """Fit the node classifier on a hash-based sample of pages. Empty input trains on synthetic layouts only."""

    def build_examples(group: pa.Table) -> pa.Table:
        task = group["task"][0].as_py()
        real = Nodes.of(group.sort_by("html")["html"].to_pylist())
        sampler = LayoutSampler(
            [word for text in real.texts for word in text.split()], seed=task
        )
        synthetic = Nodes.of(
            sampler.page() for _ in range(max(1, sampling.layouts // _TRAINING_TASKS))
        )
        is_main = synthetic.gather(
            np.array([MAIN_TEXT_MARKER in text for text in synthetic.texts]),
            np.logical_or,
        )
        labels = np.concatenate([label_nodes_from_landmarks(real), is_main])
        examples = np.column_stack(
            [
                labels,
                np.concatenate(
                    [compute_node_features(real), compute_node_features(synthetic)]
                ),
            ]
        )
        labelled = np.random.RandomState(task).permutation(examples[labels >= 0])[
            : sampling.nodes // _TRAINING_TASKS
        ]
        return pa.table(
            {
                "task": [task],
                "nodes": [len(labelled)],
                "table": [labelled.astype(np.float32).tobytes()],
            }
        )

    sample = pages.selectExpr("xxhash64(page_id, url) AS draw", "html")
    sample = hash_sample(sample, col("draw"), sampling.pages, pages.count())
    empty_pages = pages.sparkSession.range(_TRAINING_TASKS, numPartitions=1).selectExpr(
        "id AS draw", "'' AS html"
    )
    groups = sample.union(empty_pages).selectExpr(
        f"int(pmod(draw, {_TRAINING_TASKS})) AS task", "html"
    )
    groups = groups.repartitionById(_TRAINING_TASKS, "task").groupBy("task")
    parts = sorted(
        groups.applyInArrow(
            build_examples, "task long, nodes long, table binary"
        ).collect()
    )
    examples = np.concatenate(
        [
            np.frombuffer(part.table, np.float32).reshape(part.nodes, -1)
            for part in parts
        ]
    )
    return fit_boosted_trees(examples[:, 1:], examples[:, 0])


def save_extractor(spark: SparkSession, model: BoostedTrees, path: str) -> None:
    """Save a node classifier to a new directory."""
    arrays = {name: values.ravel() for name, values in vars(model).items()}
    write_arrays(spark, path, trees=[len(model.leaves)], **arrays)


def load_extractor(spark: SparkSession, path: str) -> BoostedTrees:
    arrays = read_arrays(spark, path)
    n_trees = arrays.pop("trees")[0].as_py()
    return BoostedTrees(
        **{
            name: values.to_numpy().reshape(n_trees, -1)
            for name, values in arrays.items()
        }
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` extracted from its full ``html``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with a space in
    document order. A page with no main text or a null ``html`` yields an empty string. Unclosed and unmatched tags
    are repaired much as in a browser. Ids and URLs pass through unchanged, even if null or duplicated.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, "html"):
            texts = predict_main_texts(batch["html"].to_pylist(), model)
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    input_pages = pages.selectExpr("bigint(page_id) AS page_id", "url", "html")
    return input_pages.mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )


def predict_main_texts(documents: list[str | None], model: BoostedTrees) -> list[str]:
    nodes = Nodes.of(documents)
    blocks_by_page = [[] for _ in documents]
    for node in np.flatnonzero(
        decode(nodes, model.margins(compute_node_features(nodes)))
    ):
        if nodes.texts[node]:
            blocks_by_page[nodes.pages[node]].append(nodes.texts[node])
    return [" ".join(blocks) for blocks in blocks_by_page]


def decode(nodes: Nodes, margins: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds, subject to every kept node having a kept parent."""
    subtree_scores = margins.copy()
    for level in reversed(nodes.levels):
        np.add.at(
            subtree_scores, nodes.parents[level], np.maximum(subtree_scores[level], 0)
        )
    return nodes.inherit(subtree_scores > 0, np.logical_and)


def label_nodes_from_landmarks(nodes: Nodes) -> np.ndarray:
    """Label nodes as main text (1), boilerplate (0) or unknown (-1) on pages with exactly one article element."""
    is_article = nodes.marks & TAG_BITS["article"] > 0
    roots = np.flatnonzero(nodes.depths == 0)[nodes.pages]
    inherited_bits = nodes.inherit(nodes.marks, np.bitwise_or)
    subtree_bits = nodes.gather(nodes.marks, np.bitwise_or)
    is_boilerplate = inherited_bits & BOILERPLATE_BITS > 0
    is_prose = (
        nodes.marks
        & (TAG_BITS["paragraph"] | TAG_BITS["headline"] | TAG_BITS["heading"])
        > 0
    )
    in_body = (
        nodes.inherit(is_prose & is_article[nodes.parents], np.logical_or)
        & ~is_boilerplate
    )
    is_main = nodes.gather(
        in_body & np.array([bool(text) for text in nodes.texts]), np.logical_or
    )
    is_outside_article = (inherited_bits | subtree_bits) & (
        TAG_BITS["article"] | TAG_BITS["headline"]
    ) == 0
    labels = np.where(is_main, 1, np.where(is_boilerplate | is_outside_article, 0, -1))
    return np.where(
        (nodes.gather(is_article.astype(int)) == 1)[roots] & is_main[roots], labels, -1
    )
