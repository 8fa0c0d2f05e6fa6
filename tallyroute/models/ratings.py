"""Courier ratings adjusted for addresses that consistently rate high or low."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from tallyroute.operators.joins import HotKeys, lookup_join
from tallyroute.runtime import materialize, materialize_with_metrics

# Materialize the effects at this interval to truncate the lineage.
ITERATIONS_PER_CHECKPOINT = 2


def fit_adjusted_ratings(
    facts: DataFrame, num_iterations: int = 10, prior_weight: int = 5
) -> DataFrame:
    """Fit rating = global mean + courier effect + address effect, and return ratings without the address effect.

    Each iteration solves for all address effects and then for all courier effects, shrinking them as if
    ``prior_weight`` average ratings were added. The fit runs on one narrow row per courier-address pair.
    """
    pairs, global_mean = _aggregate_courier_address_ratings(facts)
    hot_keys = HotKeys(pairs, ["address_key"], ["courier_id_dwh"])

    def solve_effects(
        key: str, other_key: str, other_effects: DataFrame | None
    ) -> DataFrame:
        if other_effects is None:
            df = pairs.withColumn("effect", lit(0.0))
        else:
            df = lookup_join(
                pairs,
                other_effects.select(other_key, "effect"),
                [other_key],
                hot_keys=hot_keys,
            )
        return df.groupBy(key).agg(
            expr(
                f"sum(stars - ratings * ({global_mean!r}D + effect)) / (sum(ratings) + {prior_weight}) AS effect"
            ),
            expr("sum(ratings) AS ratings"),
            expr("sum(stars) / sum(ratings) AS raw_rate"),
        )

    couriers = None
    for iteration in range(num_iterations):
        if iteration and iteration % ITERATIONS_PER_CHECKPOINT == 0:
            couriers = materialize(couriers)
        addresses = solve_effects("address_key", "courier_id_dwh", couriers)
        couriers = solve_effects("courier_id_dwh", "address_key", addresses)
    return couriers.selectExpr(
        "courier_id_dwh",
        "ratings",
        "raw_rate",
        f"{global_mean!r}D + effect AS adjusted_rate",
    )


def _aggregate_courier_address_ratings(facts: DataFrame) -> tuple[DataFrame, float]:
    """Return rating totals per courier-address pair, and the global mean rating.

    Each address is identified by its lowest order key.
    """
    rated = facts.where(
        "courier_id_dwh IS NOT NULL AND address IS NOT NULL AND rate BETWEEN 1 AND 5"
    )
    address_keys = rated.groupBy("address").agg(
        expr("min(order_id_dwh) AS address_key")
    )
    totals = rated.groupBy("courier_id_dwh", "address").agg(
        expr("count(*) AS ratings"), expr("sum(rate) AS stars")
    )
    keyed_totals = lookup_join(
        totals, address_keys, ["address"], "inner", hot_keys=HotKeys(rated)
    )
    pairs, metrics = materialize_with_metrics(
        keyed_totals.drop("address"), mean="nvl(sum(stars) / sum(ratings), 0)"
    )
    return pairs, metrics["mean"]
