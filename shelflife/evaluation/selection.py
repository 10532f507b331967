"""Model selection from cross-validation results. These tables are per candidate, not per sample."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    rank,
    row_number,
    when,
)

from shelflife.evaluation.metrics import LOWER_IS_BETTER, compute_metrics_long

CANDIDATE_KEY = ["workflow", "config"]

# Round scores before ranking so that floating-point summation order cannot break ties.
_SCORE_DECIMALS = 9


def compute_fold_metrics(scores: DataFrame) -> DataFrame:
    """Compute the six metrics for each workflow, candidate and fold."""
    return compute_metrics_long(scores, [*CANDIDATE_KEY, "fold"])


def average_fold_metrics(fold_metrics: DataFrame) -> DataFrame:
    """Compute the unweighted mean and standard error of non-null fold scores per candidate and metric."""
    std_err = """
        CASE WHEN COUNT(score) < 2 THEN NULL
             WHEN MIN(score) = MAX(score) THEN 0
             ELSE STDDEV_SAMP(score) / SQRT(COUNT(score)) END"""
    return fold_metrics.groupBy(*CANDIDATE_KEY, "metric").agg(
        count("score").alias("n_folds"),
        avg("score").alias("mean_score"),
        expr(std_err).alias("std_err"),
    )


def shortfall() -> Column:
    """Return a sort key for `mean_score` where lower is better, regardless of the row's `metric`."""
    rounded = F.round("mean_score", _SCORE_DECIMALS)
    return when(col("metric").isin(LOWER_IS_BETTER), rounded).otherwise(-rounded)


def select_best_per_metric(mean_metrics: DataFrame) -> DataFrame:
    """Select each workflow's best candidates per metric, including ties, and rank the workflows."""
    scored = mean_metrics.filter("mean_score IS NOT NULL").withColumn(
        "shortfall", shortfall()
    )
    workflow_window = Window.partitionBy("metric", "workflow").orderBy("shortfall")
    ranked = scored.withColumns(
        {
            "place": rank().over(workflow_window),
            "row": row_number().over(workflow_window),
        }
    )
    n_workflows = count_if(col("row") == 1)
    metric_window = Window.partitionBy("metric").orderBy("shortfall")
    n_better = n_workflows.over(metric_window) - n_workflows.over(
        metric_window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    return ranked.filter("place = 1").select(
        "workflow",
        "metric",
        "config",
        "mean_score",
        (n_better + 1).cast("int").alias("workflow_rank"),
    )


def select_best_by_f1(mean_metrics: DataFrame) -> DataFrame:
    """Select each workflow's best candidate by mean F1 and flag the overall winner. Ties are broken by name."""
    reported_metrics = ("f1", "recall", "roc_auc")
    candidates = mean_metrics.groupBy(*CANDIDATE_KEY).agg(
        expr("MAX(IF(metric = 'f1', metric, NULL)) AS criterion"),
        *(
            expr(f"MAX(IF(metric = '{name}', mean_score, NULL)) AS mean_{name}")
            for name in reported_metrics
        ),
    )
    sort_keys = [F.round("mean_f1", _SCORE_DECIMALS).desc(), *CANDIDATE_KEY]
    ranked = candidates.filter("mean_f1 IS NOT NULL").withColumns(
        {
            "place": row_number().over(
                Window.partitionBy("workflow").orderBy(*sort_keys)
            ),
            "is_winner": row_number().over(
                Window.partitionBy("criterion").orderBy(*sort_keys)
            )
            == 1,
        }
    )
    return ranked.filter("place = 1").drop("criterion", "place")
