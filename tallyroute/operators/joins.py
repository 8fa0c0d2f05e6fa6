"""Many-to-one joins that handle skew by salting hot keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from tallyroute.runtime import get_shuffle_partitions

# Keys with at least this fraction of the rows are salted; there are at most 1 / HOT_KEY_FRACTION of them.
HOT_KEY_FRACTION = 0.005
# Salts are hash-partitioned, so several per partition are needed for an even distribution.
SALTS_PER_PARTITION = 8

_SALT_COLUMN = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` using null-safe equality. Each key column appears once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(right_aliases), condition, how)
    if how == "full":
        joined = joined.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined.drop(*right_aliases.values())


def _key_hash(rows: DataFrame, keys: Sequence[str]) -> str:
    dtypes = dict(rows.dtypes)
    return f"xxhash64({', '.join(f'CAST({key} AS {dtypes[key]})' for key in keys)})"


class HotKeys:
    """Lazily detects and caches the frequent key values of a DataFrame, using bounded memory.

    All the keys in ``expected_keys`` are analyzed in a single pass on first use.
    """

    def __init__(self, rows: DataFrame, *expected_keys: Sequence[str]):
        self._rows = rows
        self._expected = [tuple(keys) for keys in expected_keys]
        self._found: dict[tuple[str, ...], str] = {}

    def condition(self, keys: Sequence[str]) -> str:
        """Return a SQL predicate that matches every hot key, plus a few harmless false positives."""
        keys = tuple(keys)
        if keys not in self._found:
            hash_exprs = {
                key: _key_hash(self._rows, key)
                for key in (keys, *self._expected)
                if key not in self._found
            }
            hashed = self._rows.selectExpr(
                *(f"{expr} AS key_{i}" for i, expr in enumerate(hash_exprs.values()))
            )
            for key, hot_hashes in zip(
                hash_exprs, hashed.freqItems(hashed.columns, HOT_KEY_FRACTION).first()
            ):
                in_list = ", ".join(f"{value}L" for value in hot_hashes)
                self._found[key] = (
                    f"{hash_exprs[key]} IN ({in_list})" if hot_hashes else "false"
                )
        return self._found[keys]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
    hot_keys: HotKeys | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table with one row per key. Supports left, inner, left_semi and left_anti.

    A lookup table within the broadcast threshold is left for Spark to broadcast. Otherwise both sides are
    shuffled: rows with hot keys are salted across all partitions by a hash of their values, and only
    the lookup rows for those keys are replicated. ``rows`` should therefore have an id or be distinct;
    ``spread_by`` restricts the hash to the given columns.
    Pass ``hot_keys`` to detect hot keys on a cheaper DataFrame than ``rows``, or to reuse them across joins.
    """
    keys = list(keys)
    if not fits_broadcast(lookup):
        is_hot = (hot_keys or HotKeys(rows)).condition(keys)
        num_salts = SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)
        # Salts must be deterministic across task retries, and computed floats can differ in their last digits.
        hash_cols = ", ".join(
            spread_by
            or (name for name, dtype in rows.dtypes if dtype not in ("float", "double"))
        )
        rows = rows.selectExpr(
            "*",
            f"if({is_hot}, int(pmod(xxhash64({hash_cols}), {num_salts})), 0) AS {_SALT_COLUMN}",
        )
        lookup = lookup.selectExpr(
            "*",
            f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0))) AS {_SALT_COLUMN}",
        )
        keys.append(_SALT_COLUMN)
    joined = (
        null_safe_join(rows, lookup, keys, how)
        if match_nulls
        else rows.join(lookup, keys, how)
    )
    return joined.drop(_SALT_COLUMN)
