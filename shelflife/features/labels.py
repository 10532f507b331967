"""Exit labels and categorical attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from shelflife.features.predictors import CATEGORICAL_PREDICTORS
from shelflife.functions.times import utc_day_of_month

ACTIVE = "active"
EXITED = "exited"
CLASSES = (ACTIVE, EXITED)
MISSING_LEVEL = "Missing"


def with_labels(skus: DataFrame) -> DataFrame:
    """Label SKUs by whether they were delisted, and fill null categorical attributes with `MISSING_LEVEL`."""
    return skus.withColumns(
        {
            "exited": expr(f"IF(deactivate_epoch IS NULL, '{ACTIVE}', '{EXITED}')"),
            **{
                name: expr(f"COALESCE(STRING({name}), '{MISSING_LEVEL}')")
                for name in CATEGORICAL_PREDICTORS
            },
            "activate_day": utc_day_of_month(col("activate_epoch")),
            "deactivate_day": utc_day_of_month(col("deactivate_epoch")),
        }
    )
