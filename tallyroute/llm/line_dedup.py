"""Corpus-wide deduplication of repeated runs of lines.

Texts are split by content-defined chunking, using a rolling hash over line hashes. A boundary depends only on
nearby lines, so a passage is chunked the same way wherever it appears. A unique line cannot belong to a duplicate
chunk, so it also acts as a boundary. This places a boundary at both ends of a quoted passage, however short.
Chunks are counted by hash, and only those with a duplicate hash are compared byte for byte. Everything
runs in the JVM.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count_if,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
)

from tallyroute.llm.documents import row_key, text_or_empty
from tallyroute.operators.joins import lookup_join
from tallyroute.runtime import materialize

# The rolling hash is a polynomial in BASE, modulo a prime.
BASE = 1_000_003
MODULUS = 2**31 - 1


@dataclass(frozen=True)
class ChunkingConfig:
    """Chunking settings. A chunk ends where the hash of the last ``window`` lines is divisible by ``mean_lines``.

    Blank lines are ignored. A split must leave at least ``min_lines`` lines on each side, and shorter chunks are
    not removed. However, a line of more than ``passage_words`` words is treated as an unwrapped passage and also
    forms its own chunk.
    """

    window: int = 2
    mean_lines: int = 3
    min_lines: int = 2
    passage_words: int = 50

    def __post_init__(self):
        if min(self.window, self.mean_lines, self.min_lines, self.passage_words) < 1:
            raise ValueError(
                "window, mean_lines, min_lines and passage_words must be positive"
            )

    def is_marked(self, run_window: WindowSpec) -> Column:
        """Return whether the rolling hash marks a candidate boundary after a line. The hash never spans runs."""
        rolling_hash = lit(0).cast("long")
        for offset in reversed(range(self.window)):
            rolling_hash = (
                rolling_hash * BASE
                + pmod(lag("line_hash", offset).over(run_window), MODULUS)
            ) % MODULUS
        return (rolling_hash % self.mean_lines).eqNullSafe(0)

    def is_cut(self, run_window: WindowSpec) -> Column:
        """Return whether a ``marked`` line is far enough from the previous mark and both ends of its run to split."""
        is_only_mark = (
            count_if("marked").over(run_window.rowsBetween(1 - self.min_lines, 0)) == 1
        )
        before = lag("line", self.min_lines - 1).over(run_window)
        after = lead("line", self.min_lines).over(run_window)
        return col("marked") & is_only_mark & before.isNotNull() & after.isNotNull()


def line_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return removable chunks: ``doc_id``, ``row_key``, ``first_line`` (1-based), ``n_lines`` and ``chunk_hash``."""
    duplicate_lines = materialize(
        _find_rows_with_duplicate_keys(
            _extract_non_blank_lines(docs, chunking), "line_hash"
        )
    )
    doc_window, run_window = (
        Window.partitionBy("row_key", *keys).orderBy("rank") for keys in ([], ["run"])
    )
    chunks = (
        duplicate_lines.withColumn("run", col("rank") - row_number().over(doc_window))
        .withColumn("marked", chunking.is_marked(run_window))
        .withColumn("cut", chunking.is_cut(run_window))
        .withColumn(
            "chunk",
            count_if("cut").over(run_window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .groupBy("doc_id", "row_key", "run", "chunk")
        .agg(sort_array(collect_list(struct("line", "line_hash"))).alias("lines"))
        .where(size("lines") >= chunking.min_lines)
        .selectExpr(
            "doc_id",
            "row_key",
            "lines[0].line AS first_line",
            "array_max(lines.line) - lines[0].line + 1 AS n_lines",
            "xxhash64(lines.line_hash) AS chunk_hash",
        )
    )
    return chunks.union(
        duplicate_lines.where("is_passage").selectExpr(
            "doc_id", "row_key", "line", "1", "xxhash64(line_hash)"
        )
    )


def deduplicate_chunks(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep only the first occurrence of each chunk, ordered by document id (nulls last) and then position.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``, ``removed_lines``
    and ``removed`` (``first_line`` and ``n_lines`` of each removed span). Lines are split on line feeds, retained
    lines are unchanged, and at least one copy of every non-blank line remains. Null or empty text counts as one
    empty line. Rows with the same id and text are treated as one document and get the same result.
    """
    candidates = _collect_spans_by_row(
        _find_rows_with_duplicate_keys(line_chunks(docs, chunking), "chunk_hash"),
        "suspects",
    )

    texts = docs.select("doc_id", row_key(), text_or_empty())
    chunk_texts = (
        _with_lines(texts.join(candidates.hint("shuffle_hash"), "row_key"))
        .selectExpr("doc_id", "row_key", "lines", "inline(suspects)")
        .selectExpr(
            r"array_join(slice(lines, first_line, n_lines), '\n') AS content",
            "struct(doc_id IS NULL AS unnamed, doc_id, row_key, first_line, n_lines) AS place",
        )
    )
    first_occurrences = _collect_spans_by_row(
        chunk_texts.groupBy("content")
        .agg(F.min("place").alias("place"))
        .select("place.*"),
        "firsts",
    )
    duplicate_spans = "array_except(suspects, coalesce(firsts, array()))"
    line_numbers = f"flatten(transform({duplicate_spans}, span -> sequence(span.first_line, span.first_line + span.n_lines - 1)))"
    removals = candidates.join(first_occurrences, "row_key", "left").selectExpr(
        "row_key", f"{line_numbers} AS numbers"
    )

    texts_with_removals = _with_lines(
        texts.join(removals.hint("shuffle_hash"), "row_key", "left")
    )
    retained_lines = "transform(array_except(sequence(1, size(lines)), gone), line -> lines[line - 1])"
    removed_spans = """zip_with(
        array_except(gone, transform(gone, line -> line + 1)),
        array_except(gone, transform(gone, line -> line - 1)),
        (first, last) -> named_struct('first_line', first, 'n_lines', last - first + 1))"""
    return _with_non_inlined_columns(
        texts_with_removals,
        gone="sort_array(array_distinct(coalesce(numbers, array())))",
    ).selectExpr(
        "doc_id",
        rf"array_join({retained_lines}, '\n') AS text",
        "size(lines) AS n_lines",
        "size(gone) AS removed_lines",
        f"{removed_spans} AS removed",
    )


def _extract_non_blank_lines(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return each document's non-blank lines with ``rank`` (among them), ``line``, ``line_hash`` and ``is_passage``."""
    line_metadata = rf"""array_compact(transform(lines, (line, place) -> if(line RLIKE '\\S', named_struct(
        'line', place + 1,
        'line_hash', xxhash64(line),
        'is_passage', line RLIKE '^\\s*+(?:\\S++\\s++){{{chunking.passage_words}}}\\S'), NULL)))"""
    rows = _with_lines(docs.select("doc_id", row_key(), text_or_empty()))
    return (
        rows.selectExpr("doc_id", "row_key", f"{line_metadata} AS outline")
        .dropDuplicates(["row_key"])
        .selectExpr("doc_id", "row_key", "posexplode(outline) AS (rank, entry)")
        .select("doc_id", "row_key", "rank", "entry.*")
    )


def _find_rows_with_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return rows with a duplicate ``key``. Keys are counted before the shuffle, and hot keys are salted."""
    rows = materialize(rows)
    return lookup_join(
        rows,
        materialize(rows.groupBy(key).count().where("count > 1").select(key)),
        [key],
        "left_semi",
    )


def _with_non_inlined_columns(rows: DataFrame, **column_exprs: str) -> DataFrame:
    """Add columns through a generator, since a projection could be inlined into a lambda and evaluated per line."""
    fields = ", ".join(f"{expr} AS {name}" for name, expr in column_exprs.items())
    return rows.selectExpr("*", f"inline_outer(array(struct({fields})))")


def _with_lines(rows: DataFrame) -> DataFrame:
    return _with_non_inlined_columns(rows, lines=r"split(text, '\n')")


def _collect_spans_by_row(chunks: DataFrame, name: str) -> DataFrame:
    return chunks.groupBy("row_key").agg(
        collect_set(struct("first_line", "n_lines")).alias(name)
    )
