"""Courier payout calculations. All amounts are exact decimals, and no rounding is applied here."""

from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import expr


@dataclass(frozen=True)
class RatingBand:
    """Payout rule for average ratings under ``below``: a share of the order total, with a per-order minimum."""

    below: float | None
    share: Decimal
    floor: Decimal

    def pay(self, order_total: str, order_count: str) -> str:
        """Return the SQL expression for the payout in this band."""
        return f"greatest(({order_total}) * {self.share}BD, ({order_count}) * {self.floor}BD)"


@dataclass(frozen=True)
class Tariff:
    """Rating bands in ascending order (the last has no upper bound), plus flat fee and tip rates.

    The methods take column names or SQL expressions.
    """

    bands: tuple[RatingBand, ...]
    fee_share: Decimal
    tip_share: Decimal

    def _by_band(self, rating: str, value_fn: Callable[[RatingBand], object]) -> Column:
        conditions = [f"< {band.below}D" for band in self.bands[:-1]] + ["IS NOT NULL"]
        branches = (
            f"WHEN ({rating}) {cond} THEN {value_fn(band)}"
            for cond, band in zip(conditions, self.bands)
        )
        return expr(f"CASE {' '.join(branches)} END")

    def band(self, rating: str) -> Column:
        """Return the 1-based band number for an unrounded average rating, or null if the rating is null."""
        return self._by_band(rating, lambda band: self.bands.index(band) + 1)

    def payout(self, rating: str, order_total: str, order_count: str) -> Column:
        """Return the greater of the band's share of the total and its per-order minimum times the order count.

        A null rating gives a null payout; a null total falls back to the minimum.
        """
        return self._by_band(rating, lambda band: band.pay(order_total, order_count))

    def payout_per_order(self, rating: str, amount: str) -> Column:
        """Aggregate a month's orders into a payout, applying the minimum to each order individually.

        Computes the sum for every band and then selects one, which avoids a second pass.
        """
        return self._by_band(
            f"avg({rating})", lambda band: f"sum({band.pay(amount, '1')})"
        )

    def processing_fee(self, order_total: str) -> Column:
        """Return the company's fee on the order total. It is not deducted from the courier's payout."""
        return expr(f"({order_total}) * {self.fee_share}BD")

    def reward(self, payout: str, tips: str) -> Column:
        """Return the payout plus the courier's share of the tips, or null if either input is null."""
        return expr(f"({payout}) + ({tips}) * {self.tip_share}BD")


# The company's tariff: exclusive upper rating bound, share of the order total and per-order minimum
# for each band, followed by the processing fee rate and the courier's share of the tips.
STANDARD_TARIFF = Tariff(
    bands=(
        RatingBand(4.0, Decimal("0.05"), Decimal(100)),
        RatingBand(4.5, Decimal("0.07"), Decimal(150)),
        RatingBand(4.9, Decimal("0.08"), Decimal(175)),
        RatingBand(None, Decimal("0.10"), Decimal(200)),
    ),
    fee_share=Decimal("0.25"),
    tip_share=Decimal("0.95"),
)
