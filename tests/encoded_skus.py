"""Synthetic encoded SKUs for the tree model tests."""

import numpy as np

from shelflife.models.encoding import Encoding
from shelflife.sources.inputs import literal_table

ENCODING = Encoding({})


def make_encoded_skus(spark, n_skus, missing_share=0.0, seed=0):
    """Generate SKUs labeled mostly by the first two features. The third is unique per SKU and the last is constant."""
    rng = np.random.default_rng(seed)
    features = rng.integers(10, size=(n_skus, len(ENCODING.names))).astype(float)
    features[:, 2], features[:, -1] = rng.random(n_skus), 1
    labels = np.where(
        features[:, 0] + features[:, 1] + rng.normal(size=n_skus) > 10,
        "exited",
        "active",
    )
    is_missing = rng.random(features.shape) < missing_share
    is_missing[:, -1] = False
    rows = zip(
        map(str, range(n_skus)),
        labels.tolist(),
        np.where(is_missing, None, features).tolist(),
    )
    return literal_table(
        spark, rows, "sku_id STRING, exited STRING, features ARRAY<DOUBLE>"
    )
