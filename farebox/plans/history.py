"""How figures change: with later loads, from one build to another, over low days."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox import rules as R
from farebox.functions.rounding import to_units
from farebox.operators.validity import valid_trips
from farebox.schemas import LOADED_AT, RAW_COLUMNS, TRIP_KEY


def kpi_revisions_by_load(raw: DataFrame, rules: R.TripRules = R.DEFAULT_RULES) -> DataFrame:
    """Each pickup month's trips and revenue as known after every load that touched it.

    A load changes a month by its new trips and, for trips known before, by the change of
    their total; these changes are added up in order of loading. Of copies loaded at one
    time the greatest total counts, and repeated rows count once.
    """
    copies = valid_trips(raw.select(*RAW_COLUMNS), rules).groupBy(*TRIP_KEY, LOADED_AT).agg(
        F.coalesce(F.max(to_units(F.col("total_amount"))), F.lit(0)).alias("cents")
    )
    # A trip has one row per load here, so even an often repeated trip is a small group.
    before = F.lag("cents").over(Window.partitionBy(*TRIP_KEY).orderBy(LOADED_AT))
    changes = (
        copies.withColumn("before", before)
        .groupBy(F.trunc("tpep_pickup_datetime", "month").alias("pickup_month"), F.col(LOADED_AT).alias("loaded_at"))
        .agg(
            F.count_if(F.col("before").isNull()).alias("new_trips"),
            F.count("before").alias("reloaded_trips"),
            F.sum(F.col("cents") - F.coalesce("before", F.lit(0))).alias("change"),
        )
    )
    month = Window.partitionBy("pickup_month")
    so_far = month.orderBy("loaded_at")
    return changes.select(
        "pickup_month",
        "loaded_at",
        F.sum("new_trips").over(so_far).alias("trips"),
        "new_trips",
        "reloaded_trips",
        (F.sum("change").over(so_far) / F.lit(100.0)).alias("total_revenue"),
        (F.lit(100.0) * F.sum("new_trips").over(so_far) / F.sum("new_trips").over(month)).alias("complete_pct"),
    )


MART_KEYS = {
    "daily_summary": ["pickup_date", "pickup_borough"],
    "hourly_patterns": ["pickup_month", "pickup_hour", "is_weekend"],
    "zone_analysis": ["location_id"],
}


def compare_builds(
    current: Mapping[str, DataFrame], candidate: Mapping[str, DataFrame], keys: Mapping[str, Sequence[str]] = MART_KEYS
) -> DataFrame:
    """Two builds of the same tables, matched by key (NULL equals NULL): per column the
    matched keys whose values differ and the largest change of a number; per table the
    keys found in one build only. A comparison with itself shows no change."""
    parts = []
    for name, key in keys.items():
        old, new = current[name], candidate[name]
        same_key = F.lit(True)
        for k in key:
            same_key &= F.col(f"old.{k}").eqNullSafe(F.col(f"new.{k}"))
        both = old.withColumn("found", F.lit(1)).alias("old").join(new.withColumn("found", F.lit(1)).alias("new"), same_key, "full")
        in_old, in_new = F.col("old.found").isNotNull(), F.col("new.found").isNotNull()
        columns = [f for f in old.schema.fields if f.name not in key]
        counts = [F.count_if(in_old & ~in_new), F.count_if(in_new & ~in_old), F.count_if(in_old & in_new)]
        for f in columns:
            a, b = F.col(f"old.{f.name}"), F.col(f"new.{f.name}")
            counts.append(F.count_if(in_old & in_new & ~a.eqNullSafe(b)))
            change = F.max(F.abs(b - a)) if isinstance(f.dataType, T.NumericType) else F.lit(None)
            counts.append(change.cast("double"))
        row = both.agg(*[c.alias(f"c{i}") for i, c in enumerate(counts)])
        per_column = [
            F.struct(F.lit(f.name).alias("column_name"), F.col(f"c{3 + 2 * i}").alias("changed"), F.col(f"c{4 + 2 * i}").alias("max_change"))
            for i, f in enumerate(columns)
        ]
        unfolded = row.select("c0", "c1", "c2", F.inline(F.array(*per_column)))
        parts.append(
            unfolded.select(
                F.lit(name).alias("mart_name"), "column_name", F.col("c0").alias("only_current"),
                F.col("c1").alias("only_candidate"), F.col("c2").alias("matched"), "changed", "max_change",
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def volume_incidents(trips: DataFrame, first: str = "2024-01-01", last: str = "2025-12-30") -> DataFrame:
    """Spells of days with less than half the trips that their weekday usually has.

    ``trips`` needs ``pickup_date``. A day is compared with the median of the same weekday
    in the four weeks before and after it. Neighbouring low days form one spell, which
    counts when it lost more trips than chance explains (3 standard errors of a count).
    Everything after the count per day works on one row a day.
    """
    days = trips.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("day")
    )
    counts = trips.groupBy("pickup_date").agg(F.count(F.lit(1)).alias("n"))
    daily = days.join(counts, F.col("day") == F.col("pickup_date"), "left").select("day", F.coalesce("n", F.lit(0)).alias("trips"))
    weeks = F.explode(F.array(*[F.lit(7 * w) for w in (-4, -3, -2, -1, 1, 2, 3, 4)]))
    usual = (
        daily.select(F.col("trips").alias("n"), "day", weeks.alias("shift"))
        .groupBy(F.date_add("day", F.col("shift")).alias("of_day"))
        .agg(F.median("n").alias("expected"))
    )
    low = daily.join(usual, F.col("day") == F.col("of_day")).where(F.col("trips") < F.col("expected") / 2)
    # Consecutive days share the date that lies their rank before them.
    spell = F.date_sub("day", F.row_number().over(Window.orderBy("day")))
    return (
        low.withColumn("spell", spell)
        .groupBy("spell")
        .agg(
            F.min("day").alias("start_date"),
            F.max("day").alias("end_date"),
            F.count(F.lit(1)).alias("days"),
            F.sum("trips").alias("trips"),
            F.sum("expected").alias("expected_trips"),
        )
        .drop("spell")
        .withColumn("lost_trips", F.col("expected_trips") - F.col("trips"))
        .where(F.col("lost_trips") > 3 * F.sqrt("expected_trips"))
    )
