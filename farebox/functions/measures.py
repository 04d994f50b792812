"""Per-trip measures: kilometres, minutes, speed, fare per km, card tip rate."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebox import rules as R
from farebox.functions.rounding import rounded_ratio, to_units


def no_nan(col: Column) -> Column:
    return F.nanvl(col.cast("double"), F.lit(None).cast("double"))


def to_int(col: Column) -> Column:
    """Round half away from zero to an int; NULL and NaN give NULL."""
    return F.round(no_nan(col)).cast("int")


def km(miles: Column) -> Column:
    """Unrounded kilometres."""
    return miles * F.lit(R.KM_PER_MILE)


def div_or_zero(num: Column, den: Column) -> Column:
    """``num / den``; 0 when the divisor is 0 or NULL; NULL when ``num`` is NULL."""
    return F.when(num.isNotNull(), F.coalesce(F.try_divide(num, den), F.lit(0.0)))


def passengers(col: Column) -> Column:
    """Integer party size; NULL or NaN counts as 0."""
    return F.coalesce(to_int(col), F.lit(0))


def speed_kmh(miles: Column, minutes: Column) -> Column:
    """Rounded km/h; 0 for a zero-minute trip."""
    return F.round(div_or_zero(km(miles), minutes / F.lit(60.0)), 2)


def fare_per_km(fare: Column, miles: Column) -> Column:
    return F.round(div_or_zero(fare, F.nullif(km(miles), F.lit(0.0))), 2)


def card_tip_pct(payment: Column, tip: Column, fare: Column) -> Column:
    """Card trips only: 100 * tip / fare rounded half away from zero to 2 dp; 0 for a
    zero fare; NULL for a NULL tip and for other payments.

    Tip and fare are whole cents, so the rate is computed exactly in integers:
    a tip of 1.84 on 12.80 is 14.375 percent and rounds to 14.38.
    """
    rate = rounded_ratio(to_units(tip) * 100, to_units(fare), 2)
    return F.when(
        (payment == R.CARD_PAYMENT) & tip.isNotNull(),
        F.when(fare == 0, F.lit(0.0)).otherwise(rate),
    )


def zero_fill(col: Column) -> Column:
    return F.coalesce(col, F.lit(0.0))
