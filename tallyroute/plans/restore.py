"""Restore missing dimension rows whose surrogate keys are still referenced by facts."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tallyroute.operators.bloom import bloom_prefilter
from tallyroute.operators.constraints import (
    find_duplicate_keys,
    find_orphan_rows,
    assert_no_violations,
)
from tallyroute.operators.joins import lookup_join
from tallyroute.plans.dimensions import COURIERS, DIMENSIONS, Dimension, read_key_map
from tallyroute.runtime import materialize, run_concurrently
from tallyroute.schemas import FCT_DELIVERIES, STG_COURIERS, STG_DELIVERIES
from tallyroute.warehouse.layers import Warehouse

# Join keys used to match a fact to its staging rows.
DELIVERY_MATCH_COLUMNS = ("order_ts", "delivery_ts", "address")


def restore_dimensions(warehouse: Warehouse) -> DataFrame:
    """Restore missing dimension keys with an unambiguous staging match, and report the status of every missing key.

    A key's candidates are the staged ids that are absent from its dimension and match one of its facts on
    ``DELIVERY_MATCH_COLUMNS``. The status is 'restored' for a one-to-one match, otherwise 'ambiguous' or 'unmatched'.
    """
    reports = run_concurrently(
        warehouse.spark,
        *(
            partial(_restore_dimension, warehouse, dimension)
            for dimension in DIMENSIONS
        ),
    )
    return reduce(DataFrame.union, reports)


def _restore_dimension(warehouse: Warehouse, dimension: Dimension) -> DataFrame:
    key = dimension.key
    staged_id = dimension.staged_id
    dimension_rows = warehouse.read(dimension.spec)
    facts = warehouse.read(FCT_DELIVERIES).selectExpr(
        "order_id_dwh AS fact", key, *DELIVERY_MATCH_COLUMNS
    )
    missing_keys = materialize(
        facts.select(key).dropna().distinct().join(dimension_rows, key, "left_anti")
    )
    orphan_facts = materialize(
        lookup_join(
            bloom_prefilter(facts, missing_keys, key), missing_keys, [key], "left_semi"
        )
    )
    # Only staging rows that match an orphan fact are relevant, so prefilter on the join keys.
    prefiltered = materialize(
        bloom_prefilter(
            warehouse.read(STG_DELIVERIES).select(
                "id", staged_id, *DELIVERY_MATCH_COLUMNS
            ),
            orphan_facts,
            *DELIVERY_MATCH_COLUMNS,
        )
    )
    existing_ids = (
        bloom_prefilter(read_key_map(warehouse, dimension), prefiltered, staged_id)
        .select(staged_id)
        .distinct()
    )
    orphan_staged = materialize(find_orphan_rows(prefiltered, existing_ids, staged_id))

    candidates = _find_match_candidates(
        orphan_facts, key, orphan_staged, staged_id
    ).selectExpr(key, f"sole AS {staged_id}", "true AS matched")
    reverse_candidates = _find_match_candidates(
        orphan_staged, staged_id, orphan_facts, key
    ).selectExpr(staged_id, f"sole AS {key}", "true AS agreed")
    match_results = materialize(
        orphan_facts.groupBy(key)
        .agg(count("*").alias("facts"))
        .join(candidates, key, "left")
        .join(reverse_candidates, [key, staged_id], "left")
        .selectExpr(
            "*",
            "if(agreed, 'restored', if(matched, 'ambiguous', 'unmatched')) AS status",
        )
    )

    restored = match_results.where("agreed").select(key, staged_id)
    if dimension is COURIERS:
        names = (
            warehouse.read(STG_COURIERS)
            .groupBy(staged_id)
            .agg(expr("min_by(name, id) AS name"))
        )
        restored = restored.join(names, staged_id, "left")
    restored = restored.withColumnRenamed(staged_id, dimension.source_id)
    duplicates = {
        f"repeated {column}": find_duplicate_keys(
            restored, bloom_prefilter(dimension_rows, restored, column), column
        )
        for column in (key, dimension.source_id)
    }
    assert_no_violations(dimension.spec.full_name, duplicates)
    written = warehouse.table(dimension.spec).append(restored).rows
    return match_results.join(written, key, "left").selectExpr(
        f"'{dimension.spec.name}' AS table_name",
        f"{key} AS lost_key",
        "facts",
        "status",
        f"{dimension.source_id} AS source_id",
        "name" if dimension is COURIERS else "string(NULL) AS name",
    )


def _find_match_candidates(
    rows: DataFrame, column: str, other_rows: DataFrame, other_column: str
) -> DataFrame:
    """Return each ``column`` value with a match in ``other_rows``, and the matching value as ``sole`` if it is unique.

    Only the min and max of ``other_column`` are joined, which avoids fan-out when many rows share a join key.
    """
    bounds = other_rows.groupBy(*DELIVERY_MATCH_COLUMNS).agg(
        F.min(other_column).alias("low"), F.max(other_column).alias("high")
    )
    matched = lookup_join(
        rows.where("order_ts IS NOT NULL"),
        bounds,
        DELIVERY_MATCH_COLUMNS,
        "inner",
        match_nulls=True,
    )
    return matched.groupBy(column).agg(
        expr("if(min(low) = max(high), min(low), NULL) AS sole")
    )
