"""User click and order activity over time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from shelflife.analysis.audits import with_row_share
from shelflife.functions.text import count_distinct_ids
from shelflife.operators.ranking import nulls_last, with_running_totals


def build_user_timelines(actions: DataFrame) -> DataFrame:
    """Number each user's timestamped actions chronologically and add the seconds since the previous action.

    Timestamp ties are broken by action kind (clicks before orders), then by SKU id. Skewed users such as
    crawlers are split across tasks, as `with_running_totals` does for any group too large for a single task.
    """
    # The generator blocks predicate pushdown, which would parse every timestamp twice.
    parsed = actions.selectExpr(
        "INLINE(ARRAY(STRUCT(user_id, request_epoch, action_kind, sku_id)))",
        "1 AS steps",
    )
    valid_actions = parsed.filter("user_id IS NOT NULL AND request_epoch IS NOT NULL")
    sort_keys = ["request_epoch", "action_kind", *nulls_last("sku_id")]
    return with_running_totals(
        valid_actions, ["user_id"], sort_keys, ["steps"], maxima=["request_epoch"]
    ).selectExpr(
        "user_id",
        "steps_before + 1 AS step_no",
        "TIMESTAMP_SECONDS(request_epoch) AS request_time",
        "action_kind",
        "sku_id",
        "request_epoch - request_epoch_before AS gap_seconds",
    )


def summarize_weekly_activity(actions: DataFrame) -> DataFrame:
    """Count rows, distinct users and distinct SKUs per action kind, weekday and hour."""
    return with_row_share(
        actions.groupBy("action_kind", "day_of_week", "hour_of_day").agg(
            count("*").alias("n_rows"),
            count_distinct_ids("user_id").alias("n_users"),
            count_distinct_ids("sku_id").alias("n_skus"),
        )
    )
