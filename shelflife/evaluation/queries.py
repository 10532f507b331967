"""Named queries that evaluate the holdout scores in a data directory's `past_scores` table."""

from pyspark.sql import DataFrame, SparkSession

from shelflife.evaluation import metrics, selection
from shelflife.evaluation.selection import CANDIDATE_KEY
from shelflife.sources.inputs import read_input


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "past_scores")


def fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, Brier score, precision, recall, F1 and ROC AUC per candidate and fold."""
    return selection.compute_fold_metrics(_load_scores(spark, data_dir))


def cv_metric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each candidate's metrics across folds, with standard errors."""
    return selection.average_fold_metrics(fold_metrics(spark, data_dir))


def best_scores_per_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workflow's best cross-validated score and rank for every metric."""
    return selection.select_best_per_metric(cv_metric_summary(spark, data_dir))


def best_config_by_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the candidate with the highest cross-validated F1 per workflow and identify the best overall."""
    return selection.select_best_by_f1(cv_metric_summary(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's confusion matrix, pooled across folds."""
    return metrics.compute_confusion_matrix(
        _load_scores(spark, data_dir), CANDIDATE_KEY
    )


def metrics_by_event_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's per-class metrics, so active-class scores are not mistaken for exit detection."""
    return metrics.compute_per_class_metrics(
        _load_scores(spark, data_dir), CANDIDATE_KEY
    )


def score_residual_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each candidate's probabilities and residuals to show whether it over- or under-predicts exits."""
    return metrics.summarize_residuals(_load_scores(spark, data_dir), CANDIDATE_KEY)


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and observed exit rates by probability bin; class weights and resampling make them diverge."""
    return metrics.compute_calibration_curve(
        _load_scores(spark, data_dir), CANDIDATE_KEY
    )


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candidate's true and false positives at every threshold."""
    return metrics.compute_threshold_curves(
        _load_scores(spark, data_dir), CANDIDATE_KEY
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each candidate's ROC AUC to within about 0.001 without ranking individual predictions."""
    return metrics.estimate_roc_auc(_load_scores(spark, data_dir), CANDIDATE_KEY)
