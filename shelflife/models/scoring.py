"""Score new SKUs with a stored exit model, and measure their drift from the training data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, least

from shelflife.features.predictors import CATEGORICAL_PREDICTORS, PREDICTOR_NAMES
from shelflife.models.fitting import ExitModel
from shelflife.operators.ranking import with_running_totals
from shelflife.sources.inputs import literal_table


def score_features(model: ExitModel, features: DataFrame) -> DataFrame:
    """Return each SKU's label, predictors and exit risk, flagging categorical levels not seen in training."""
    encoding = model.recipe.encoding
    known_level_checks = [
        col(name).isin(levels) for name, levels in encoding.levels.items()
    ]
    rows = encoding.encode(features, PREDICTOR_NAMES).withColumn(
        "unseen_level", ~least(*known_level_checks)
    )
    return model.score(rows).drop("features")


def predictor_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Return each predictor's drift `distance` and the count of current rows outside the baseline's range or levels.

    The distance is the Kolmogorov-Smirnov statistic for numeric predictors, and total variation for categorical ones.
    """
    stack_args = ", ".join(
        (
            f"'{name}', {name}, NULL"
            if name in CATEGORICAL_PREDICTORS
            else f"'{name}', NULL, BIGINT({name})"
        )
        for name in PREDICTOR_NAMES
    )
    unpivot_expr = (
        f"STACK({len(PREDICTOR_NAMES)}, {stack_args}) AS (predictor, level, number)"
    )
    counts = (
        baseline.selectExpr("1 AS is_old", unpivot_expr)
        .union(current.selectExpr("0", unpivot_expr))
        .withColumn("filled", expr("INT(level IS NOT NULL OR number IS NOT NULL)"))
        .groupBy("predictor", "level", "number")
        .agg(
            expr("SUM(is_old * filled) AS old"),
            expr("SUM((1 - is_old) * filled) AS new"),
            expr("SUM(is_old * (1 - filled)) AS null_old"),
            expr("SUM((1 - is_old) * (1 - filled)) AS null_new"),
        )
    )
    cumulative = with_running_totals(
        counts, ["predictor"], ["number", "level"], ["old", "new"]
    )
    freq_diff = "ABS(TRY_DIVIDE(old, old_total) - TRY_DIVIDE(new, new_total))"
    cdf_diff = "ABS(TRY_DIVIDE(old_before + old, old_total) - TRY_DIVIDE(new_before + new, new_total))"
    is_outside = "old = 0 AND (level IS NOT NULL OR old_before IN (0, old_total))"
    metrics = [
        *(
            f"COALESCE(SUM({column}), 0) AS n_{column}"
            for column in ("old", "new", "null_old", "null_new")
        ),
        f"IF(COUNT(level) > 0, LEAST(SUM({freq_diff}) / 2, SIGN(SUM({freq_diff}))), MAX({cdf_diff})) AS distance",
        f"IF(SUM(old) > 0 AND SUM(new) > 0, SUM(IF({is_outside}, new, 0)), NULL) AS n_outside",
    ]
    predictors = literal_table(
        baseline.sparkSession, zip(PREDICTOR_NAMES), "predictor STRING"
    )
    return (
        cumulative.unionByName(predictors, allowMissingColumns=True)
        .groupBy("predictor")
        .agg(*map(expr, metrics))
    )
