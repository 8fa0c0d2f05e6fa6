"""Audits of raw feed responses: fetch completeness, schema drift and invalid values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.functions.times import format_seconds
from tallyroute.functions.values import TIMESTAMP
from tallyroute.sources.feeds import DELIVERY_FEED, Feed
from tallyroute.sources.pages import (
    is_end_marker,
    build_field_error_exprs,
    extract_page_records,
    parse_pages,
)


def add_page_size(pages: DataFrame, feed: Feed) -> DataFrame:
    """Add ``size``, the number of JSON array elements of any type. It is null for an invalid page."""
    return parse_pages(pages, feed).selectExpr(
        "* EXCEPT (records)", "array_size(records) AS size"
    )


def audit_fetches(pages: DataFrame, feed: Feed) -> DataFrame:
    """Summarize each fetch: failed and duplicate responses, received and missing records, and whether it ended.

    If an offset has multiple valid pages, the latest one is used.
    """
    offset_aggs = (
        "count(*) AS responses",
        "count(size) AS usable",
        "max_by(size, if(size IS NULL, NULL, page_id)) AS size",
        "bool_or(ends) AS ended",
    )
    fetch_aggs = (
        "sum(responses) AS responses",
        "sum(responses - usable) AS failed",
        "sum(greatest(usable - 1, 0)) AS repeated_pages",
        "nvl(sum(size), 0) AS records",
        "nvl(max(page_offset + size), 0) AS next_offset",
        "bool_or(ended) AS ended",
    )
    return (
        add_page_size(pages.withColumn("ends", is_end_marker(feed)), feed)
        .groupBy("fetch_id", "page_offset")
        .agg(*map(expr, offset_aggs))
        .groupBy("fetch_id")
        .agg(*map(expr, fetch_aggs))
        .selectExpr(
            "* EXCEPT (ended)",
            "greatest(next_offset - records, 0) AS missing_records",
            "ended",
        )
    )


def record_layouts(pages: DataFrame, feed: Feed) -> DataFrame:
    """Detect schema drift by comparing each distinct list of field names with the feed's declared fields."""
    expected_fields = f"array({', '.join(map(repr, feed.field_names))})"
    # The parsed records identify which elements are JSON objects, but only the raw text preserves field order.
    elements_df = parse_pages(pages, feed).selectExpr(
        "page_id",
        "inline_outer(arrays_zip(records, from_json(body, 'array<string>'))) AS (record, text)",
    )
    return (
        elements_df.where("record IS NOT NULL")
        .selectExpr("page_id", "json_object_keys(text) AS names")
        .groupBy(expr("array_join(names, ',') AS layout"))
        .agg(
            expr("count(*) AS records"),
            expr("min(page_id) AS first_page_id"),
            expr(
                f"min(array_size(array_except({expected_fields}, names))) AS missing_fields"
            ),
            expr(
                f"min(array_size(array_except(names, {expected_fields}))) AS extra_fields"
            ),
        )
        .selectExpr(
            "*",
            f"""CASE WHEN layout = array_join({expected_fields}, ',') THEN 'expected'
                     WHEN missing_fields + extra_fields = 0 THEN 'reordered'
                     ELSE 'changed' END AS status""",
        )
    )


def unfit_values(pages: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per field value that is invalid for its staging column, with the reason in ``problem``."""
    error_exprs = build_field_error_exprs(feed)
    stack_args = ", ".join(
        f"'{name}', string({error_expr})" for name, error_expr in error_exprs.items()
    )
    return (
        extract_page_records(pages, feed)
        .selectExpr(
            "page_id",
            "pos",
            f"stack({len(error_exprs)}, {stack_args}) AS (field_name, problem)",
        )
        .where("problem IS NOT NULL")
    )


def get_resume_points(pages: DataFrame) -> DataFrame:
    """Return the last element's order timestamp and the resulting resume point for each non-empty delivery page."""
    last_ts_expr = "try_element_at(records, -1).order_ts"
    # The inline generator blocks predicate pushdown of the filter below, which would parse the JSON twice.
    summary_expr = f"inline(array(struct(array_size(records), {last_ts_expr}))) AS (elements, last_text)"
    return (
        parse_pages(pages, DELIVERY_FEED)
        .selectExpr("page_id", "fetch_id", summary_expr)
        .where("elements > 0")
        .selectExpr(
            "page_id",
            "fetch_id",
            "elements",
            f"{TIMESTAMP.value('last_text')} AS last_order_ts",
        )
        .withColumn("resume_from", format_seconds("last_order_ts"))
    )
