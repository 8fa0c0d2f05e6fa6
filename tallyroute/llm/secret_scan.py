"""Detect and redact credentials in text.

Three regex rules detect assignments, access keys and long hex strings. In addition, every value in a credential
context is scored by its estimated guess count. Only hard-to-guess values are reported, since placeholders and
ordinary prose are easy to guess: they consist of simple patterns and the corpus's most frequent words.
"""

import re
from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyroute.llm.documents import text_or_empty
from tallyroute.llm.guess_cost import (
    MAX_WORD_LENGTH,
    find_min_cost_segmentation,
    build_word_ranks,
)
from tallyroute.llm.vocabulary import word_counts
from tallyroute.llm.words import split_batches_by_size
from tallyroute.runtime import materialize_with_metrics

_IGNORE_CASE_FLAGS = re.IGNORECASE | re.ASCII
_ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)

# Regex rules by kind: the pattern to report, and the minimum length of its last capture group (the secret).
SECRET_RULES = {
    "assign": (re.compile(_ASSIGNMENT_PATTERN, _IGNORE_CASE_FLAGS), 6),
    "access": (re.compile("(AKIA[A-Z0-9]+)"), 20),
    "hex": (re.compile("([0-9a-f][0-9a-f]{23,})"), 24),
}
HEURISTIC_KIND = "credential"
SECRET_KINDS = (*SECRET_RULES, HEURISTIC_KIND)

# Credential contexts: after a key name or command-line option, in an authorization header, or in a URL.
_CREDENTIAL_CONTEXT_PATTERN = re.compile(
    r"""(?: (?:pass(?:word|wd|wort|phrase|code)|pwd|secret|token|credentials?|(?:api|access|secret|private)[_-]?key)
            (?:["']?[ \t]*+(?:=>|:=|[:=])|[ ](?:is|was):?(?=[ ]))[ \t]*+
          | --(?:password|token|secret|api-key)[ ]++
          | (?:\bbearer|authorization:[ ]*+basic)[ ]++ )
        (?: "([^"\n]++)" | '([^'\n]++)' | ["']?([^\s"']*[^\s"'.,;)]) )
      | ://[^\s/:@]*+:([^\s/@]++)@""",
    _IGNORE_CASE_FLAGS | re.VERBOSE,
)
# Prefilter: every assignment or credential context match contains one of these keywords.
_CONTEXT_KEYWORDS = (
    "pass",
    "pwd",
    "secret",
    "token",
    "key",
    "credential",
    "bearer",
    "authorization",
    "://",
)
# References to a secret stored elsewhere: variables, templates and function calls.
_CODE_REFERENCE_PATTERN = re.compile(
    r"\$[A-Z_]+$|[$%#]?[{(<]|[A-Za-z_][\w.]*[(\[]$|[a-z_]+\.[a-z_.]+[(\[A-Z]"
)

_FINDINGS_SCHEMA = """array<struct<
    start: long, end: long, kind: string, log10_guesses: double, patterns: array<string>, value_start: long>>"""


def find_frequent_words(docs_df: DataFrame, min_frequency: float = 2e-6) -> list[str]:
    """Build a dictionary-attack word list of at most ``1 / min_frequency`` corpus words, most frequent first."""
    words_df = word_counts(docs_df).where(
        col("word").rlike(rf"^\p{{L}}{{3,{MAX_WORD_LENGTH}}}$")
    )
    repeated_df, metrics = materialize_with_metrics(
        words_df.where("count > 1"), total="zeroifnull(sum(count))"
    )
    frequent_words = repeated_df.where(
        col("count") >= min_frequency * metrics["total"]
    ).toArrow()
    return frequent_words.sort_by([("count", "descending"), ("word", "ascending")])[
        "word"
    ].to_pylist()


def scan_secrets(
    docs_df: DataFrame, dictionary: Sequence[str] = (), min_log10_guesses: float = 7.0
) -> DataFrame:
    """Return each row's ``doc_id``, ``findings`` and ``redacted`` text, with every secret replaced by its kind.

    A finding has ``start`` and ``end`` (code points, end exclusive) and ``kind``. An assignment starts at its key name.
    The secret itself begins at ``value_start``: only that part is redacted, and ``log10_guesses`` and ``patterns``
    describe its minimum-cost segmentation. Findings are sorted by start, then in SECRET_KINDS order. Rule-based
    findings are reported regardless of strength. Null text is treated as empty; ids may be null or duplicated.
    """
    word_ranks_bc = docs_df.sparkSession.sparkContext.broadcast(
        build_word_ranks(list(dictionary))
    )
    fields = {
        "start": pa.int64(),
        "end": pa.int64(),
        "kind": pa.string(),
        "log10_guesses": pa.float64(),
    }
    findings_type = pa.list_(
        pa.struct(
            {**fields, "patterns": pa.list_(pa.string()), "value_start": pa.int64()}
        )
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches):
            texts = batch["text"].to_pylist()
            findings = [
                find_secrets(text, word_ranks_bc.value, min_log10_guesses)
                for text in texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "findings": pa.array(findings, findings_type),
                    "redacted": pa.array(map(_redact, texts, findings), pa.string()),
                }
            )

    texts_df = docs_df.select(col("doc_id").cast("long"), text_or_empty())
    return texts_df.mapInArrow(
        scan_partition, f"doc_id long, findings {_FINDINGS_SCHEMA}, redacted string"
    )


def find_secrets(
    text: str, word_ranks: Mapping[str, int], min_log10_guesses: float
) -> list[dict]:
    lower_text = text.lower()
    has_keyword = any(keyword in lower_text for keyword in _CONTEXT_KEYWORDS)
    spans = [
        (match.start(), *match.span(pattern.groups), kind)
        for kind, (pattern, min_length) in SECRET_RULES.items()
        if has_keyword or kind != "assign"
        for match in pattern.finditer(text)
        if len(match[pattern.groups]) >= min_length
    ]
    if has_keyword:
        rule_spans = {span[1:3] for span in spans}
        value_spans = (
            match.span(match.lastindex)
            for match in _CREDENTIAL_CONTEXT_PATTERN.finditer(text)
        )
        candidate_spans = (
            span
            for span in value_spans
            if span not in rule_spans and not _CODE_REFERENCE_PATTERN.match(text, *span)
        )
        spans += [(start, start, end, HEURISTIC_KIND) for start, end in candidate_spans]

    findings = []
    for start, value_start, end, kind in sorted(
        spans, key=lambda span: (span[0], SECRET_KINDS.index(span[3]))
    ):
        log10_guesses, segments = find_min_cost_segmentation(
            text[value_start:end], word_ranks
        )
        if kind != HEURISTIC_KIND or log10_guesses >= min_log10_guesses:
            strength = {
                "log10_guesses": log10_guesses,
                "patterns": [segment.pattern for segment in segments],
            }
            findings.append(
                {
                    "start": start,
                    "end": end,
                    "kind": kind,
                    **strength,
                    "value_start": value_start,
                }
            )
    return findings


def _redact(text: str, findings: list[dict]) -> str:
    parts, cursor = [], 0
    for finding in sorted(
        findings,
        key=lambda finding: (
            finding["value_start"],
            SECRET_KINDS.index(finding["kind"]),
        ),
    ):
        if finding["value_start"] >= cursor:
            parts += [text[cursor : finding["value_start"]], f"[{finding['kind']}]"]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
