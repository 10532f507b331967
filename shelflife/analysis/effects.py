"""Effects of first-party entry into a product space on the demand and survival of third-party SKUs.

Entry is the platform's first listing in the space. Full dates are compared as day numbers relative to the
month: below 1 for earlier dates and above the month's length for later ones.
"""

import calendar
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, expr, greatest, lit, product

from shelflife.functions.times import utc_date
from shelflife.panel.catalogue import third_party
from shelflife.sources.scratch import materialize

OUTCOMES = ["units_sold", "n_clicks"]


def _with_lifecycle_days(df: DataFrame, month: str) -> tuple[DataFrame, int]:
    """Return third-party rows with `first_day`, `entry_day` and `exit_day`, and the length of `month` (yyyy-MM)."""
    month_start = date.fromisoformat(f"{month}-01")
    last_day = calendar.monthrange(month_start.year, month_start.month)[1]
    listing_day, entry_day, exit_day = (
        datediff(utc_date(col(name)), lit(month_start)) + 1
        for name in ("activate_epoch", "space_platform_epoch", "deactivate_epoch")
    )
    day_cols = {
        "first_day": greatest(listing_day, lit(1)),
        "entry_day": entry_day,
        "exit_day": exit_day,
    }
    return (
        third_party(df).filter("space_entered IS NOT NULL").withColumns(day_cols),
        last_day,
    )


def _fit_day_effects(cohort_days: DataFrame, last_day: int) -> np.ndarray:
    """Fit day fixed effects net of SKU effects for the entry flag and each outcome, from daily cohort totals."""
    agg_exprs = [F.sum("skus"), expr("SUM(after_entry * skus)"), *map(F.sum, OUTCOMES)]
    totals = np.zeros((last_day, last_day, len(agg_exprs)))
    for first_day, day, *values in (
        cohort_days.groupBy("first_day", "day_of_month").agg(*agg_exprs).collect()
    ):
        totals[first_day - 1, day - 1] = values
    normal_matrix = np.zeros((last_day, last_day))
    moments = np.zeros((last_day, len(agg_exprs) - 1))
    for start, cohort in enumerate(totals):
        centering_matrix = np.eye(last_day - start) - 1 / (last_day - start)
        normal_matrix[start:, start:] += cohort[-1, 0] * centering_matrix
        moments[start:] += centering_matrix @ cohort[start:, 1:]
    return np.linalg.lstsq(normal_matrix, moments, rcond=1e-12)[0].T


def estimate_entry_effects(panel: DataFrame, month: str) -> DataFrame:
    """Estimate the effect of first-party entry on daily third-party units and clicks with two-way fixed effects.

    Each SKU is observed from its listing day to month end; days after delisting are included as lost demand.
    Treatment is assigned per product space, so the regression needs only one row per space, first day and day,
    and standard errors are clustered by space. Spaces with unknown entry status are excluded.
    """
    sku_days, last_day = _with_lifecycle_days(panel, month)
    cohort_days = materialize(
        sku_days.filter(f"day_of_month BETWEEN first_day AND {last_day}")
        .groupBy("product_space", "entry_day", "first_day", "day_of_month")
        .agg(count("*").alias("skus"), *(F.sum(name).alias(name) for name in OUTCOMES))
        .withColumn("after_entry", expr("COALESCE(INT(day_of_month >= entry_day), 0)")),
        "space_days",
    )
    treatment_fe, *outcome_fes = _fit_day_effects(cohort_days, last_day).tolist()
    day_idx = col("day_of_month") - 1
    n_skus = col("skus")
    end = last_day + 1
    treated_share = expr(
        f"({end} - GREATEST(LEAST(entry_day, {end}), first_day)) / ({end} - first_day)"
    )
    mean_day_fe = lit(
        [float(np.mean(treatment_fe[start:])) for start in range(last_day)]
    )[col("first_day") - 1]
    treatment_residual = F.round(
        col("after_entry") - lit(treatment_fe)[day_idx] - treated_share + mean_day_fe,
        12,
    )
    adjusted_outcomes = {
        name: col(name) - n_skus * lit(fe)[day_idx]
        for name, fe in zip(OUTCOMES, outcome_fes)
    }
    space_agg_exprs = [
        f"SUM(IF(day_of_month = {last_day}, skus, 0)) AS skus",
        "MAX(after_entry) AS entered",
        "SUM(flag * excess) AS xy",
        "SUM(flag * flag * skus) AS xx",
    ]
    space_stats = (
        cohort_days.withColumns({"flag": treatment_residual, **adjusted_outcomes})
        .unpivot(
            ["product_space", "day_of_month", "skus", "after_entry", "flag"],
            OUTCOMES,
            "outcome",
            "excess",
        )
        .groupBy("outcome", "product_space")
        .agg(*map(expr, space_agg_exprs))
    )
    effect = "TRY_DIVIDE(SUM(xy), SUM(xx))"
    sum_squared_scores = f"GREATEST(SUM(xy * xy) - 2 * {effect} * SUM(xy * xx) + POW({effect}, 2) * SUM(xx * xx), 0)"
    agg_exprs = [
        "SUM(skus) AS n_skus",
        "COUNT(*) AS n_spaces",
        "SUM(entered) AS n_entered_spaces",
        f"{effect} AS effect",
        f"TRY_DIVIDE(SQRT({sum_squared_scores} * TRY_DIVIDE(COUNT(*), COUNT(*) - 1)), SUM(xx)) AS std_err",
    ]
    return space_stats.groupBy("outcome").agg(*map(expr, agg_exprs))


def compute_survival_curves(master: DataFrame, month: str) -> DataFrame:
    """Compute Kaplan-Meier curves for third-party listings over the month, stratified by `after_entry`.

    A SKU is at risk from its listing day through its delisting day and is censored at month end. It counts as
    `after_entry` only from the first-party entry day onward, which avoids immortal time bias.
    """
    skus, last_day = _with_lifecycle_days(master, month)
    daily_hazards = (
        skus.groupBy("first_day", "entry_day", "exit_day")
        .count()
        .withColumn("day_of_month", expr(f"EXPLODE(SEQUENCE(1, {last_day}))"))
        .filter("day_of_month >= first_day AND (day_of_month <= exit_day) IS NOT FALSE")
        .groupBy(
            expr("COALESCE(INT(day_of_month >= entry_day), 0) AS after_entry"),
            "day_of_month",
        )
        .agg(
            F.sum("count").alias("n_at_risk"),
            expr("SUM(IF(day_of_month = exit_day, count, 0)) AS n_exits"),
        )
        .withColumn("hazard", col("n_exits") / col("n_at_risk"))
    )
    cumulative_window = Window.partitionBy("after_entry").orderBy("day_of_month")
    return daily_hazards.withColumn(
        "survival", product(1 - col("hazard")).over(cumulative_window)
    )
