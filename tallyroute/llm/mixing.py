"""Weighted mixing of sources with exact word budgets.

Each document gets a pseudorandom hash key. A source's documents are range-sorted by that key across partitions,
and a distributed prefix sum of their word counts finds where the source's budget is exhausted. A budget larger
than the source is filled with full epochs first. The result is one cutoff per source, so the texts themselves
are never sorted. Everything runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    expr,
    isnull,
    least,
    length,
    lit,
    regexp_count,
    split,
    struct,
    when,
    xxhash64,
)

from tallyroute.llm.documents import text_or_empty
from tallyroute.operators.joins import null_safe_join, lookup_join
from tallyroute.operators.windows import SlicedWindow, group_sum, running_sum
from tallyroute.runtime import materialize, materialize_with_metrics


@dataclass(frozen=True)
class MixtureConfig:
    """Source weights and size limits for a data mixture.

    ``weights`` is either a dict keyed by source, where missing sources get zero weight, or a tuple assigned
    cyclically to sources in code-point order, nulls last. The total budget is ``total_share`` times the corpus word
    count. Each source is capped at ``max_epochs`` times its own word count, and the excess goes to the others.
    """

    weights: tuple[float, ...] | dict[str | None, float]
    total_share: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, dict) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_epochs) < 0:
            raise ValueError(
                "a mixture needs weights, and no figure of it may be negative"
            )

    def weigh(self, sources: DataFrame) -> DataFrame:
        """Add a ``weight`` column to a DataFrame with one row per source."""
        if isinstance(self.weights, dict):
            cases = (
                when(col("source").eqNullSafe(name), float(weight))
                for name, weight in self.weights.items()
            )
            return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
        name_window = SlicedWindow([], ["unnamed", "source"])
        ranked = name_window.compute(
            sources.withColumn("unnamed", isnull("source")), place=running_sum("1")
        )
        weight = lit([float(weight) for weight in self.weights])[
            (col("place") - 1) % len(self.weights)
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    def draw(self) -> Column:
        return xxhash64(lit(self.seed), "doc_id", text_or_empty()).alias("draw")


def plan_mix(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Compute how many words each row contributes to the mixture, including repeats.

    Columns: ``doc_id``, ``size`` (words), ``source_size``, ``target``, ``taken`` and ``source``. Per source,
    ``taken`` sums to the rounded target. Null is treated as a regular source, and a text with no words contributes
    nothing. Rows with the same source, id and text get the same result: if the cutoff falls on them, they split
    the remaining budget evenly, rounded down. The result is independent of partitioning and row order.
    """
    doc_sizes = _compute_doc_sizes(docs, mixture)
    return _with_epoch_cutoffs(
        doc_sizes, _compute_epoch_cutoffs(doc_sizes, mixture)
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "whole_copies * size + part_words AS taken",
        "source",
    )


def mix_documents(
    docs: DataFrame, mixture: MixtureConfig, length_column: str | None = None
) -> DataFrame:
    """Build the mixture described by ``plan_mix``, with one row per sampled copy and the original ids preserved.

    At each source's cutoff, one copy is truncated to the remaining word budget and its ``length_column`` is updated.
    """
    rows = docs.select("source", mixture.draw(), "doc_id", struct("*").alias("row"))
    copies = _with_epoch_cutoffs(
        rows, _compute_epoch_cutoffs(_compute_doc_sizes(docs, mixture), mixture)
    ).selectExpr(
        "row",
        "explode(concat(array_repeat(0, int(whole_copies)), array_remove(array(int(part_words)), 0))) AS cut_after",
    )
    words = split("row.text", r"(?<=\S)(?=\s)")
    text_prefix = array_join(F.slice(words, 1, col("cut_after")), "")
    truncated = col("row").withField("text", text_prefix)
    if length_column:
        truncated = truncated.withField(
            length_column, length(text_prefix).cast(docs.schema[length_column].dataType)
        )
    output_row = when(col("cut_after") > 0, truncated).otherwise(col("row"))
    return copies.select(output_row.alias("row")).select("row.*")


def compute_source_targets(sources: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add a ``target`` word count to a DataFrame with one row per source (``source``, ``source_size``).

    Uses water-filling: sources saturate in order of their ceiling per unit of weight. Assuming all sources before a
    given one are saturated yields a candidate level for the rest, and the true level is the maximum of these. There
    may be as many sources as web hosts, so these sums are also distributed. They use decimals so that the result
    does not depend on partitioning.
    """
    weighted = mixture.weigh(sources).selectExpr(
        "source",
        "source_size",
        "CAST(weight AS decimal(28, 15)) AS weight",
        f"CAST(if(weight > 0, source_size * {float(mixture.max_epochs)}D, 0) AS decimal(28, 6)) AS ceiling",
    )
    running_totals = SlicedWindow([], ["room", "source"]).compute(
        weighted.withColumn("room", expr("try_divide(double(ceiling), weight)")),
        ceilings=running_sum("ceiling"),
        weights=running_sum("weight"),
        all_words=group_sum("source_size"),
        all_weights=group_sum("weight"),
    )
    remaining_words = (
        f"all_words * {float(mixture.total_share)}D - (ceilings - ceiling)"
    )
    level = expr(f"try_divide({remaining_words}, all_weights - weights + weight)")
    levels, metrics = materialize_with_metrics(
        running_totals.withColumn("level", level), highest="zeroifnull(max(level))"
    )
    target = least(col("ceiling").cast("double"), col("weight") * metrics["highest"])
    return levels.select("source", "source_size", target.alias("target"))


def _compute_doc_sizes(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    word_count = regexp_count(text_or_empty(), lit(r"\S+")).cast("long")
    return materialize(
        docs.select("source", mixture.draw(), "doc_id", word_count.alias("size"))
    )


def _compute_epoch_cutoffs(doc_sizes: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Return each source's number of full ``epochs`` and the cutoff (``cut``) of its final, partial epoch."""
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    budgets = compute_source_targets(sources, mixture).selectExpr(
        "*",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    key_totals = doc_sizes.groupBy("source", "draw", "doc_id").agg(
        F.sum("size").alias("words"), count("*").alias("rows")
    )
    running_totals = SlicedWindow(["source"], ["draw", "doc_id"]).compute(
        key_totals, through=running_sum("words")
    )
    cutoffs = (
        lookup_join(
            running_totals,
            budgets.select("source", "rest"),
            ["source"],
            "inner",
            match_nulls=True,
        )
        .where("through - words <= rest AND rest < through")
        .selectExpr(
            "source",
            "struct(draw, doc_id) AS cut",
            "(rest - through + words) DIV rows AS cut_words",
        )
    )
    return materialize(null_safe_join(budgets, cutoffs, ["source"], "left"))


def _with_epoch_cutoffs(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    return lookup_join(
        rows, cutoffs, ["source"], match_nulls=True, spread_by=["draw"]
    ).selectExpr(
        "*",
        "epochs + if(struct(draw, doc_id) < cut, 1, 0) AS whole_copies",
        "if(struct(draw, doc_id) = cut, cut_words, 0) AS part_words",
    )
