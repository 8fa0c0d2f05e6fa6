"""Decode landed responses into typed records, parsing each body once and entirely in the JVM."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from tallyroute.operators.joins import lookup_join
from tallyroute.sources.feeds import Feed

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_EMPTY_ARRAY_PATTERN = r"\A[ \t\r\n]*\[[ \t\r\n]*\][ \t\r\n]*\z"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN})*+)(-?\d[\d.eE+-]*+)'


def parse_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each body into ``records``, with one struct of the feed's fields as strings per array element.

    Fields are matched by exact name, and non-object elements become null. ``records`` itself is null
    unless the status is 200 and the body is a valid JSON array.

    Spark's parsers ignore text after the first JSON value. To detect it, the body is wrapped in an array that
    ends with the body's checksum, which is the second element only if the body is exactly one value.

    The variant parser preserves numeric precision but rejects duplicate keys. Only those pages fall back to
    per-element parsing with ``from_json``, with numbers quoted so that they are not converted to doubles.
    """
    record_schema = (
        f"struct<{', '.join(f'`{name}`: string' for name in feed.field_names)}>"
    )
    first_field = feed.field_names[0]
    checksum = "string(xxhash64(body))"

    def wrap_with_checksum(body_expr: str) -> str:
        return f"""concat('[', {body_expr}, ',[{{"{first_field}":"', {checksum}, '"}}]]')"""

    def parse_elements(body_expr: str) -> str:
        return f"from_json({wrap_with_checksum(body_expr)}, 'array<array<string>>', {_STRICT_JSON_OPTIONS})"

    variant_expr = f"try_cast(try_parse_json({wrap_with_checksum('body')}) AS array<array<{record_schema}>>)"
    # Blank out string literals to distinguish JSON objects from strings that look like objects.
    masked_elements = parse_elements(
        f"""regexp_replace(body, r'{_STRING_PATTERN}', '""')"""
    )
    quoted_elements = parse_elements(
        f"""regexp_replace(body, r'{_NUMBER_PATTERN}', '$1"$2"')"""
    )
    fallback_expr = f"""zip_with({masked_elements}, {quoted_elements}, (outlines, texts) -> zip_with(outlines, texts,
        (outline, text) -> if(startswith(outline, '{{'), from_json(text, '{record_schema}'), NULL)))"""
    parse_expr = rf"if(http_status = 200 AND body RLIKE r'\A\s*\[', coalesce({variant_expr}, {fallback_expr}), NULL) AS parsed"
    return pages.selectExpr("*", parse_expr).selectExpr(
        "* EXCEPT (parsed)",
        f"if(get(get(parsed, 1), 0).`{first_field}` = {checksum}, get(parsed, 0), NULL) AS records",
    )


def extract_page_records(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per JSON object in a valid page, with ``pos``, ``record`` and all page columns except ``body``."""
    return _explode_records(parse_pages(pages, feed)).where("record IS NOT NULL")


def _explode_records(parsed_pages: DataFrame) -> DataFrame:
    # An inner explode makes Spark infer a filter on the array, which would parse each body again.
    return parsed_pages.selectExpr(
        "* EXCEPT (body, records)", "posexplode_outer(records) AS (pos, record)"
    )


def build_field_cast_exprs(feed: Feed) -> list[str]:
    """Build SQL expressions that cast the fields of ``record`` to staging columns. Invalid values become null."""
    return [
        f"{field.kind.value(f'record.{field.name}')} AS {field.column}"
        for field in feed.fields
    ]


def build_field_error_exprs(feed: Feed) -> dict[str, str]:
    """Map each field of ``record`` to a SQL expression that returns its validation error, or null if it is valid."""
    return {
        field.name: field.kind.problem(f"record.{field.name}") for field in feed.fields
    }


def decode_pages(pages: DataFrame, feed: Feed) -> DataFrame:
    """Decode and validate pages, producing one row per array element and one per unusable page.

    Returns all page columns except ``body``, plus ``pos``, the staging columns and ``reason``, which is
    null for a valid record. Invalid rows keep the received payload in ``evidence``.
    """
    error_exprs = (
        f"concat({error_expr}, ':{name}')"
        for name, error_expr in build_field_error_exprs(feed).items()
    )
    reason_expr = f"""CASE WHEN unusable THEN 'unusable_page'
                      WHEN record IS NULL THEN 'not_an_object'
                      ELSE coalesce({", ".join(error_exprs)}) END"""
    parsed_pages = parse_pages(pages, feed).selectExpr(
        "*",
        "records IS NULL AS unusable",
        "if(records IS NULL, body, NULL) AS unusable_body",
    )
    return (
        _explode_records(parsed_pages)
        .where("unusable OR pos IS NOT NULL")
        .selectExpr("*", f"{reason_expr} AS reason")
        .selectExpr(
            "* EXCEPT (record, unusable, unusable_body)",
            *build_field_cast_exprs(feed),
            "if(reason IS NULL, NULL, coalesce(unusable_body, to_json(record))) AS evidence",
        )
    )


def is_end_marker(feed: Feed) -> Column:
    """Return a predicate that matches end-of-feed responses without parsing the body."""
    status_clause = f" OR http_status = {feed.end_status}" if feed.end_status else ""
    return expr(
        f"((http_status = 200 AND body RLIKE r'{_EMPTY_ARRAY_PATTERN}'){status_clause}) IS TRUE"
    )


def flag_pages_after_end(
    pages: DataFrame, feed: Feed, fetch_pages: DataFrame
) -> DataFrame:
    """Add ``after_end``, true if a page's offset is past its fetch's lowest end marker in ``fetch_pages``."""
    end_offsets = (
        fetch_pages.where(is_end_marker(feed))
        .groupBy("fetch_id")
        .agg(expr("min(page_offset) AS end_offset"))
    )
    return lookup_join(pages, end_offsets, ["fetch_id"]).selectExpr(
        "* EXCEPT (end_offset)", "(page_offset > end_offset) IS TRUE AS after_end"
    )
