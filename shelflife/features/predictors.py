"""Definitions of the twenty exit predictors."""

from typing import NamedTuple

COMPETITION = "Competition-related"
PERFORMANCE = "Platform performance"
INHERENT = "Inherent characteristic"


class Predictor(NamedTuple):
    """A predictor's entry in the data dictionary."""

    name: str
    category: str
    description: str


PREDICTORS = [
    Predictor("attribute1", INHERENT, "The grade of the product, or 'Missing'."),
    Predictor("attribute2", INHERENT, "The size of the product, or 'Missing'."),
    Predictor(
        "space_entered",
        COMPETITION,
        "Whether the platform newly listed a SKU of its own in the space.",
    ),
    Predictor(
        "space_skus",
        COMPETITION,
        "How many SKUs of any seller share the product space.",
    ),
    Predictor(
        "space_t1_skus",
        COMPETITION,
        "How many SKUs the platform itself sells in the product space.",
    ),
    Predictor(
        "space_t2_skus",
        COMPETITION,
        "How many SKUs outside sellers offer in the product space.",
    ),
    Predictor(
        "brand_t1_skus",
        COMPETITION,
        "How many SKUs of the brand the platform itself sells.",
    ),
    Predictor(
        "brand_t2_skus",
        COMPETITION,
        "How many SKUs of the brand outside sellers offer.",
    ),
    Predictor(
        "brand_t1_activated",
        COMPETITION,
        "How many SKUs of the brand the platform newly listed.",
    ),
    Predictor(
        "brand_t2_activated",
        COMPETITION,
        "How many SKUs of the brand outside sellers newly listed.",
    ),
    Predictor(
        "max_idle_streak",
        PERFORMANCE,
        "The longest run of listed days without a sale or a click.",
    ),
    Predictor(
        "price_decile_space",
        PERFORMANCE,
        "The tenth of its space's prices in which the SKU starts the month.",
    ),
    Predictor(
        "price_decile_brand",
        PERFORMANCE,
        "The tenth of its brand's prices in which the SKU starts the month.",
    ),
    Predictor(
        "price_decile_overall",
        PERFORMANCE,
        "The tenth of all prices in which the SKU starts the month.",
    ),
    Predictor(
        "order_decile_space",
        PERFORMANCE,
        "The SKU's tenth in its space by the space's units, so by id alone.",
    ),
    Predictor(
        "order_decile_brand",
        PERFORMANCE,
        "The SKU's tenth in its brand by the units that its space sold.",
    ),
    Predictor(
        "order_decile_overall",
        PERFORMANCE,
        "The SKU's tenth in the market by the units that its space sold.",
    ),
    Predictor(
        "click_decile_space",
        PERFORMANCE,
        "The SKU's tenth in its space by the space's clicks, so by id alone.",
    ),
    Predictor(
        "click_decile_brand",
        PERFORMANCE,
        "The SKU's tenth in its brand by the clicks that its space drew.",
    ),
    Predictor(
        "click_decile_overall",
        PERFORMANCE,
        "The SKU's tenth in the market by the clicks that its space drew.",
    ),
]

PREDICTOR_NAMES = [predictor.name for predictor in PREDICTORS]
CATEGORICAL_PREDICTORS = [
    predictor.name for predictor in PREDICTORS if predictor.category == INHERENT
]
NUMERIC_PREDICTORS = [
    name for name in PREDICTOR_NAMES if name not in CATEGORICAL_PREDICTORS
]

IS_COMPLETE = " AND ".join(f"{name} IS NOT NULL" for name in PREDICTOR_NAMES)
