"""Strict data quality gate for the fact load: one blocking violation rejects the whole batch."""

from dataclasses import dataclass
from datetime import date

from tallyroute.plans.facts import (
    deduplicate_records,
    get_loaded_order_ids,
    merge_orders,
    get_staged_rows_for_orders,
)
from tallyroute.plans.loads import read_pending_rows
from tallyroute.runtime import materialize_with_metrics
from tallyroute.warehouse.cursors import LOAD_FACTS
from tallyroute.warehouse.layers import Warehouse
from tallyroute.warehouse.tables import Batch


@dataclass(frozen=True)
class QualityRule:
    """A check on a batch's merged orders. Each order matching ``condition`` counts as ``weight`` violations."""

    name: str
    blocking: bool
    condition: str
    weight: str = "1"


QUALITY_GATE_RULES = (
    QualityRule("null_order", True, "order_id IS NULL", weight="records"),
    QualityRule("conflicting_order", True, "order_id IS NOT NULL AND conflicting"),
    QualityRule("already_loaded", False, "loaded"),
)


@dataclass(frozen=True)
class ValidationResult:
    """Violation counts per rule for a deduplicated batch."""

    violations: dict[QualityRule, int]
    batch_rows: int

    @property
    def blockers(self) -> dict[str, int]:
        return {
            rule.name: count
            for rule, count in self.violations.items()
            if rule.blocking and count
        }

    @property
    def may_write(self) -> bool:
        return not self.blockers


def validate_pending_facts(warehouse: Warehouse, run_date: date) -> ValidationResult:
    """Accept or reject the pending fact batch as a whole, as a database with enforced key constraints would.

    Violating rows are quarantined once per failed rule. The fact table and its cursor are not
    modified; the caller is responsible for loading.
    """
    batch_df = read_pending_rows(warehouse, LOAD_FACTS, run_date)
    merged_df = merge_orders(deduplicate_records(batch_df)).select(
        "order_id", "records", "conflicting"
    )
    loaded_df = get_loaded_order_ids(warehouse, among=batch_df).selectExpr(
        "order_id", "true AS loaded"
    )
    orders_df, counts = materialize_with_metrics(
        merged_df.join(loaded_df, "order_id", "left"),
        batch_rows="nvl(sum(records), 0)",
        **{
            rule.name: f"nvl(sum(if({rule.condition}, {rule.weight}, 0)), 0)"
            for rule in QUALITY_GATE_RULES
        },
    )
    reason_exprs = ", ".join(
        f"if({rule.condition}, '{rule.name}', NULL)" for rule in QUALITY_GATE_RULES
    )
    invalid_orders_df = orders_df.selectExpr(
        "order_id", f"array_compact(array({reason_exprs})) AS reason"
    ).where("size(reason) > 0")
    violations_df = get_staged_rows_for_orders(batch_df, invalid_orders_df).selectExpr(
        "* EXCEPT (reason)", "explode(reason) AS reason"
    )
    batch_marker = (
        f"{counts['batch_rows']} records after {warehouse.cursor(LOAD_FACTS, run_date)}"
    )
    warehouse.quarantine("fact_gate", violations_df, Batch("fact_gate", batch_marker))
    return ValidationResult(
        {rule: counts[rule.name] for rule in QUALITY_GATE_RULES}, counts["batch_rows"]
    )
