"""Connected components of orders and couriers, linked by shared deliveries or addresses."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tallyroute.operators.components import find_linked_groups
from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.runtime import materialize


def find_connected_orders(staged: DataFrame) -> DataFrame:
    """Find orders that are connected to others by shared delivery ids, directly or transitively."""
    deliveries = staged.where("order_id IS NOT NULL AND delivery_id IS NOT NULL")
    components = find_linked_groups(
        deliveries.selectExpr("order_id AS member", "delivery_id AS link")
    )
    return components.toDF("order_id", "group_id", "group_orders", "group_deliveries")


def find_territories(
    facts: DataFrame, min_visits: int = 2, min_percent: int = 2
) -> DataFrame:
    """Group couriers by shared regular addresses. A courier who shares none forms their own territory.

    An address is regular for a courier if it has at least ``min_visits`` and ``min_percent`` of their orders.
    """
    visits = facts.where("courier_id_dwh IS NOT NULL AND address <> ''").selectExpr(
        "courier_id_dwh AS member", "address AS link"
    )
    courier_totals = visits.groupBy("member").agg(expr("count(*) AS orders"))
    candidate_edges = (
        visits.groupBy("member", "link").count().where(f"count >= {min_visits}")
    )
    edges = materialize(
        lookup_join(
            candidate_edges,
            courier_totals,
            ["member"],
            "inner",
            hot_keys=HotKeys(visits),
        )
        .where(f"count * 100 >= orders * {min_percent}")
        .select("member", "link")
    )
    return (
        courier_totals.join(edges.groupBy("member").count(), "member", "left")
        .join(find_linked_groups(edges), "member", "left")
        .selectExpr(
            "member AS courier_id_dwh",
            "coalesce(group_id, member) AS territory_id",
            "coalesce(group_members, 1) AS territory_couriers",
            "coalesce(group_links, count, 0) AS territory_addresses",
        )
    )
