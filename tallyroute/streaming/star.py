"""Load the star schema incrementally from the staging stream."""

from pyspark.sql import DataFrame

from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.plans.dimensions import (
    COURIERS,
    DELIVERIES,
    ORDERS,
    extend_dimension,
    with_surrogate_keys,
)
from tallyroute.plans.facts import append_facts, flag_loaded
from tallyroute.runtime import materialize
from tallyroute.schemas import DELIVERY_RECORD, FACT_VALUES
from tallyroute.streaming.runs import process_available_batches
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch

_LOADED_VALUES_HASH = f"xxhash64(string(struct({', '.join(FACT_VALUES)})))"
_STAGED_VALUES_HASH = _LOADED_VALUES_HASH.replace("total_sum", "order_sum")
_REJECTION_REASON = f"""CASE WHEN order_id IS NULL THEN 'null_order'
                   WHEN order_ts IS NULL THEN 'null_order_time'
                   WHEN {_STAGED_VALUES_HASH} <> coalesce(loaded_values, first_values) THEN 'changed_values'
                   WHEN loaded OR id > first_id THEN 'already_loaded' END AS reason"""


def feed_star(warehouse: Warehouse, staged: DataFrame) -> None:
    """Load each new order's first complete record into the fact table, however late it arrives. No cursor is used.

    The stream must arrive in staging ID order. All other rows are quarantined with a rejection reason,
    which is 'changed_values' for an extra charge or a corrected time, address or rating.
    """

    def load_batch(batch_df: DataFrame, batch: Batch) -> None:
        complete_rows = batch_df.where("order_id IS NOT NULL AND order_ts IS NOT NULL")
        first_record_aggs = (
            "min(id) AS first_id",
            f"min_by({_STAGED_VALUES_HASH}, id) AS first_values",
        )
        order_keys = extend_dimension(
            warehouse, ORDERS, complete_rows, *first_record_aggs
        ).keys
        orders = flag_loaded(
            warehouse, order_keys, f"{_LOADED_VALUES_HASH} AS loaded_values"
        )
        classified = materialize(
            lookup_join(batch_df, orders, ["order_id"]).selectExpr(
                "*", _REJECTION_REASON
            )
        )
        warehouse.quarantine(
            "feed_star",
            classified.where("reason IS NOT NULL").select(*batch_df.columns, "reason"),
            batch,
        )

        # Write the fact table last so that a retried batch is classified the same way as on its first attempt.
        new_facts = (
            classified.where("reason IS NULL")
            .drop("order_id")
            .withColumnRenamed("order_sum", "total_sum")
        )
        hot_keys = HotKeys(new_facts, ["courier_id"], ["delivery_id"])
        delivery_keys = extend_dimension(warehouse, DELIVERIES, new_facts).keys
        facts_with_keys = with_surrogate_keys(
            warehouse, new_facts, [COURIERS], hot_keys
        )
        append_facts(
            warehouse,
            lookup_join(
                facts_with_keys, delivery_keys, ["delivery_id"], hot_keys=hot_keys
            ),
        )

    process_available_batches(
        warehouse, "feed_star", staged.select("id", *DELIVERY_RECORD), load_batch
    )
