"""Build feature vectors for MLlib linear models and compute their scores as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column
from pyspark.sql.functions import array, lit


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble the `features` vector column used to fit an estimator."""
    return array_to_vector(array(*features)).alias("features")


def linear_score(model: Model, features: Sequence[Column]) -> Column:
    """Return a fitted model's intercept plus the weighted sum of the features.

    Unlike `model.transform`, this runs in generated code and avoids sending the model to the
    executors. The model can't be serialised once its session has observed a write.
    """
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return sum(terms, lit(model.intercept))
