"""Join helpers for sides of checked size and for keys that hold many rows.

A side is broadcast only after counting that it holds at most a given number
of rows; beyond that the join stays a shuffle join. A key that holds a large
share of the rows (one case file may carry a tenth of all metadata) is spread
over several tasks by salting, so no single task receives the whole group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that the helpers broadcast.
BROADCAST_MAX_ROWS = 1_000_000

# Salting defaults: a key is hot when it holds about HOT_KEY_MIN_ROWS rows or more;
# each over SALT_BUCKETS tasks.
HOT_KEY_MIN_ROWS = 1_000_000
SALT_BUCKETS = 32
# Share of rows sampled to find hot keys.
HOT_KEY_SAMPLE = 0.01

_SALT = "_salt"
_HOT = "_hot"


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True if ``df`` has at most ``max_rows`` rows; reads at most one more."""
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``broadcast(df)`` if its row count is within ``max_rows``, else ``df``
    unchanged, so the join falls back to a shuffle join."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int = HOT_KEY_MIN_ROWS,
             fraction: float = HOT_KEY_SAMPLE) -> DataFrame:
    """The keys holding about ``min_rows`` rows or more, estimated from a
    ``fraction`` sample of the rows: at most one key per ``min_rows`` rows.

    A key that holds ``min_rows`` rows shows up ``min_rows * fraction`` times
    in the sample on average, so hot keys are found reliably while only the
    sample is aggregated; a key that is missed simply joins unsalted, which
    is still exact. Counting is a partial aggregation, combined map-side."""
    sample = df.select(*keys)
    threshold = float(min_rows)
    if fraction < 1.0:
        sample = sample.sample(fraction=fraction, seed=29)
        threshold = max(1.0, min_rows * fraction)
    return (sample.groupBy(*keys).count()
            .where(F.col("count") >= threshold)
            .select(*keys))


def salted_join(big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner",
                spread_by: str | None = None, hot: DataFrame | None = None,
                buckets: int = SALT_BUCKETS, min_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
    """Equi-join ``big`` to ``small`` on ``keys``, spreading hot keys.

    ``small`` should hold few rows per key (typically one). Rows of ``big``
    with a hot key get a salt in ``[0, buckets)`` taken from the hash of the
    ``spread_by`` column; the matching rows of ``small`` are repeated once per
    salt. Other keys keep salt 0 and join as usual. ``how`` is ``inner``,
    ``left``, ``left_semi`` or ``left_anti`` (``big`` is the left side).
    """
    if hot is None:
        hot = hot_keys(big, keys, min_rows=min_rows,
                       fraction=HOT_KEY_SAMPLE if min_rows >= 100 / HOT_KEY_SAMPLE else 1.0)
    hot = bounded_broadcast(hot.withColumn(_HOT, F.lit(True)))
    spread = F.xxhash64(F.col(spread_by)) if spread_by else F.rand(17)
    big_s = (big.join(hot, list(keys), "left")
             .withColumn(_SALT, F.when(F.col(_HOT), F.pmod(spread, F.lit(buckets)))
                         .otherwise(F.lit(0)).cast("int"))
             .drop(_HOT))
    small_s = (small.join(hot, list(keys), "left")
               .withColumn(_SALT, F.explode(
                   F.when(F.col(_HOT), F.sequence(F.lit(0), F.lit(buckets - 1)))
                   .otherwise(F.array(F.lit(0)))))
               .drop(_HOT))
    return big_s.join(small_s, [*keys, _SALT], how).drop(_SALT)
