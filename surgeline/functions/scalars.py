"""Scalar column functions: relative change, clock encoding, finiteness, tiers and marker sizes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

POS_INF = float("inf")
NEG_INF = float("-inf")

# Clock periods of the feature tables: hours on a 23-step circle, minutes on a 59-step circle,
# so hour 0 and hour 23 (minute 0 and minute 59) encode alike.
HOUR_PERIOD = 23
MINUTE_PERIOD = 59

# Risk tiers of a pump probability: above 0.7 is high risk, above 0.4 caution, else stable.
HIGH_RISK_ABOVE = 0.7
CAUTION_ABOVE = 0.4


def nan_to_null(c: Column) -> Column:
    """Missing values are NULL, never NaN, so comparisons and aggregates treat them alike."""
    return F.when(~F.isnan(c), c)


def is_finite(c: Column) -> Column:
    """True for a non-null value that is neither NaN nor an infinity."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(POS_INF))


def finite_or_zero(c: Column) -> Column:
    """Missing, NaN and infinite values become 0."""
    return F.when(is_finite(c), c).otherwise(F.lit(0.0))


def relative_change(current: Column, previous: Column) -> Column:
    """``current / previous - 1`` with the zero branches written out.

    A zero previous value gives +inf (or -inf) for a non-zero current value and NULL for 0/0;
    a NULL on either side gives NULL. ANSI division would raise on a zero divisor instead.
    """
    return (
        F.when(current.isNull() | previous.isNull(), F.lit(None).cast("double"))
        .when(
            previous == 0,
            F.when(current > 0, F.lit(POS_INF)).when(current < 0, F.lit(NEG_INF)),
        )
        .otherwise(current / previous - 1.0)
    )


def clock_features(ts: Column, hour_period: int = HOUR_PERIOD, minute_period: int = MINUTE_PERIOD) -> dict:
    """sin and cos of the UTC hour and minute of ``ts`` on circles of the given periods."""
    hour = F.hour(ts).cast("double")
    minute = F.minute(ts).cast("double")
    two_pi = 2.0 * math.pi
    return {
        "hour_sin": F.sin(F.lit(two_pi) * hour / hour_period),
        "hour_cos": F.cos(F.lit(two_pi) * hour / hour_period),
        "minute_sin": F.sin(F.lit(two_pi) * minute / minute_period),
        "minute_cos": F.cos(F.lit(two_pi) * minute / minute_period),
    }


def risk_tier(prob: Column) -> Column:
    """`HIGH RISK` above 0.7, `CAUTION` above 0.4, else `STABLE`; a NULL probability is stable."""
    p = F.coalesce(prob, F.lit(0.0))
    return (
        F.when(p > HIGH_RISK_ABOVE, F.lit("HIGH RISK"))
        .when(p > CAUTION_ABOVE, F.lit("CAUTION"))
        .otherwise(F.lit("STABLE"))
    )


def trade_intensity(amount: Column) -> Column:
    """Chart marker size: the amount clipped to [0, 1], times 10, plus 2."""
    return F.least(F.greatest(amount, F.lit(0.0)), F.lit(1.0)) * 10.0 + 2.0
