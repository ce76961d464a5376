"""Trailing window statistics over daily series."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Horizon name → n; the frame covers days date-(n+1) … date-1.
DEFAULT_HORIZONS: Mapping[str, int] = {"1d": 1, "2d": 2, "1w": 7}


def rolling_stats(daily: DataFrame, key: str, date_col: str, value_col: str,
                  horizons: Mapping[str, int] = DEFAULT_HORIZONS) -> DataFrame:
    """Trailing mean, sample deviation and coefficient of variation per horizon.

    For horizon ``n`` the frame of a row holds the rows of the same key dated
    from ``date - (n + 1)`` to ``date - 1`` calendar days, both inclusive; the
    current day is excluded. Empty frames give a NULL mean, frames with fewer
    than two rows a NULL deviation, and a zero mean a NULL ratio.

    All horizons share one partitioning and ordering, so Spark plans a single
    shuffle, sort and window node for them. Frames are counted in days
    (``unix_date``), so daylight-saving changes cannot shift them.
    """
    order = F.unix_date(F.col(date_col))
    cols = []
    for name, n in horizons.items():
        w = Window.partitionBy(key).orderBy(order).rangeBetween(-(n + 1), -1)
        mean = F.avg(F.col(value_col)).over(w)
        std = F.stddev_samp(F.col(value_col)).over(w)
        cols += [
            mean.alias(f"mean_{name}"),
            std.alias(f"std_{name}"),
            F.try_divide(std, mean).alias(f"cv_{name}"),
        ]
    return daily.select(key, date_col, value_col, *cols)
