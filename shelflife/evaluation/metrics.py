"""Per-group classification metrics. Each input row has a `truth` label and a `p_exited` probability.

All groups are evaluated in the same pass, and no group is ever sorted in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, explode, when

from shelflife.features.labels import ACTIVE, EXITED
from shelflife.operators.ranking import with_running_totals

DECISION_THRESHOLD = 0.5
METRICS = ["accuracy", "brier", "precision", "recall", "f1", "roc_auc"]
LOWER_IS_BETTER = ["brier"]

PREDICTED_CLASS = f"CASE p_exited > {DECISION_THRESHOLD} WHEN TRUE THEN '{EXITED}' WHEN FALSE THEN '{ACTIVE}' END"

# Confusion matrix cells as (name, true class, predicted class), with exit as the positive class.
_CONFUSION_CELLS = [
    ("tp", EXITED, EXITED),
    ("fp", ACTIVE, EXITED),
    ("fn", EXITED, ACTIVE),
    ("tn", ACTIVE, ACTIVE),
]


def usable(scores: DataFrame) -> DataFrame:
    """Filter to rows with a valid label and a probability in [0, 1]. All metrics ignore other rows."""
    return scores.filter(
        f"truth IN ('{ACTIVE}', '{EXITED}') AND p_exited >= 0 AND p_exited <= 1"
    )


def _count_by_score(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count `exited` and `active` rows per distinct score, with running totals over higher scores (`_before`)."""
    counts = (
        usable(scores)
        .groupBy(*group_cols, "p_exited")
        .agg(
            F.expr(f"COUNT_IF(truth = '{EXITED}') AS exited"),
            F.expr(f"COUNT_IF(truth = '{ACTIVE}') AS active"),
        )
    )
    return with_running_totals(
        counts, group_cols, [-col("p_exited")], ["exited", "active"]
    )


def _class_metric_exprs(tp: str, fp: str, fn: str) -> dict[str, str]:
    return {
        "precision": f"TRY_DIVIDE({tp}, {tp} + {fp})",
        "recall": f"TRY_DIVIDE({tp}, {tp} + {fn})",
        "f1": f"IF({tp} + {fp} > 0 AND {tp} + {fn} > 0, TRY_DIVIDE(2 * {tp}, 2 * {tp} + {fp} + {fn}), NULL)",
    }


def compute_metrics(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and the six metrics per group, with exit as the positive class.

    A metric with a zero denominator is null. ROC AUC is exact, with tied pairs counted as 0.5.
    """
    count_exprs = [
        f"COALESCE(SUM({label}) FILTER (WHERE {PREDICTED_CLASS} = '{pred}'), 0) AS {name}"
        for name, label, pred in _CONFUSION_CELLS
    ]
    agg_exprs = [
        "SUM(exited + active) AS n_rows",
        "SUM(exited * POW(1 - p_exited, 2) + active * POW(p_exited, 2)) / SUM(exited + active) AS brier",
        "TRY_DIVIDE(SUM(active * (exited_before + exited / 2)), DOUBLE(SUM(exited)) * SUM(active)) AS roc_auc",
    ]
    group_stats = (
        _count_by_score(scores, group_cols)
        .groupBy(*group_cols)
        .agg(*map(F.expr, count_exprs + agg_exprs))
    )
    ratio_exprs = {
        "accuracy": "(tp + tn) / n_rows",
        **_class_metric_exprs("tp", "fp", "fn"),
    }
    return group_stats.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in ratio_exprs.items())
    )


def compute_metrics_long(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Unpivot the output of `compute_metrics` to one row per group and metric."""
    unpivoted = compute_metrics(scores, group_cols).unpivot(
        [*group_cols, "n_rows"], METRICS, "metric", "score"
    )
    return unpivoted.select(*group_cols, "metric", "score", "n_rows")


def compute_per_class_metrics(
    scores: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute metrics with each class as the positive class, using `p_exited` as the score for both."""
    exited_exprs = [f"'{EXITED}'", "accuracy", "precision", "recall", "f1", "roc_auc"]
    active_exprs = [
        f"'{ACTIVE}'",
        "accuracy",
        *_class_metric_exprs("tn", "fn", "fp").values(),
        "1 - roc_auc",
    ]
    aliases = "event_class, accuracy, precision_score, recall_score, f1, roc_auc"
    return compute_metrics(scores, group_cols).selectExpr(
        *group_cols,
        f"STACK(2, {', '.join(exited_exprs + active_exprs)}) AS ({aliases})",
    )


def compute_confusion_matrix(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows by true and predicted class. Returns four rows per group, including zero counts."""
    count_exprs = [
        f"COUNT_IF(truth = '{label}' AND {PREDICTED_CLASS} = '{pred}') AS {name}"
        for name, label, pred in _CONFUSION_CELLS
    ]
    stack_args = ", ".join(
        f"'{label}', '{pred}', {name}" for name, label, pred in _CONFUSION_CELLS
    )
    counts = usable(scores).groupBy(*group_cols).agg(*map(F.expr, count_exprs))
    return counts.selectExpr(
        *group_cols,
        f"STACK({len(_CONFUSION_CELLS)}, {stack_args}) AS (truth, predicted, n_rows)",
    )


def summarize_residuals(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the min, mean and max of probabilities and residuals (label minus probability) per group."""
    label = f"INT(truth = '{EXITED}')"
    stat_exprs = [
        f"{agg_func}({expr}) AS {agg_func}_{name}"
        for name, expr in {"p": "p_exited", "residual": f"{label} - p_exited"}.items()
        for agg_func in ("min", "mean", "max")
    ]
    agg_exprs = ["COUNT(*) AS n_rows", f"AVG({label}) AS exit_rate", *stat_exprs]
    return usable(scores).groupBy(*group_cols).agg(*map(F.expr, agg_exprs))


def compute_calibration_curve(
    scores: DataFrame, group_cols: Sequence[str], n_bins: int = 10
) -> DataFrame:
    """Compute predicted and observed exit rates per group and equal-width probability bin, numbered from 1."""
    bin_col = F.expr(f"INT(LEAST(FLOOR(p_exited * {n_bins}) + 1, {n_bins})) AS band_no")
    agg_exprs = [
        "COUNT(*) AS n_rows",
        "AVG(p_exited) AS mean_p",
        f"AVG(INT(truth = '{EXITED}')) AS exit_rate",
    ]
    return usable(scores).groupBy(*group_cols, bin_col).agg(*map(F.expr, agg_exprs))


def compute_threshold_curves(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact ROC and precision-recall curves, using each distinct score as an inclusive threshold."""
    tp = "(exited_before + exited)"
    fp = "(active_before + active)"
    return _count_by_score(scores, group_cols).selectExpr(
        *group_cols,
        "p_exited AS threshold",
        f"{tp} AS tp",
        f"{fp} AS fp",
        f"TRY_DIVIDE({tp}, exited_total) AS recall_score",
        f"TRY_DIVIDE({fp}, active_total) AS false_alarm_rate",
        f"{tp} / ({tp} + {fp}) AS precision_score",
    )


def estimate_roc_auc(
    scores: DataFrame, group_cols: Sequence[str], n_quantiles: int = 1_000
) -> DataFrame:
    """Estimate ROC AUC to within about 1.2 / n_quantiles in a single scan that shuffles only quantile sketches.

    Each class is approximated by `n_quantiles` evenly spaced score quantiles, and the exact AUC is computed
    on those. The quantiles are observed scores, so ties and dense score ranges keep their weight.
    """
    probabilities = (
        f"ARRAY({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    class_quantiles = (
        usable(scores)
        .groupBy(*group_cols, "truth")
        .agg(
            count("*").alias("size"),
            F.expr(
                f"APPROX_PERCENTILE(p_exited, {probabilities}, {10 * n_quantiles}) AS quantiles"
            ),
        )
    )
    score_window = Window.partitionBy(*group_cols).orderBy("score")
    is_exited = col("truth") == EXITED
    is_active = col("truth") == ACTIVE
    active_cumulative = count_if(is_active).over(score_window)
    active_tied = count_if(is_active).over(
        score_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    ranked = class_quantiles.select(
        *group_cols, "truth", "size", explode("quantiles").alias("score")
    ).withColumn("beaten", (active_cumulative - active_tied / 2) / n_quantiles)
    return ranked.groupBy(*group_cols).agg(
        F.max(when(is_exited, col("size")).otherwise(0)).alias("n_exited"),
        F.max(when(is_active, col("size")).otherwise(0)).alias("n_active"),
        when(bool_or(is_active), avg(when(is_exited, col("beaten")))).alias("roc_auc"),
    )
