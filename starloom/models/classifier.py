"""Logistic regression over numeric and high-cardinality categorical features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    lit,
    log,
    pmod,
    when,
    xxhash64,
)

from starloom.models.linear import feature_vector, linear_score
from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.sources.files import checkpoint
from starloom.sources.tables import materialize

_FOLDS = 5
# Pseudo-count that smooths each category's positive rate towards the global rate.
_PRIOR_EXAMPLES = 10


def predict_probability(
    examples: DataFrame,
    label: str,
    is_training: Column,
    numbers: Sequence[str],
    categories: Sequence[str],
    unit: str,
) -> DataFrame:
    """Fit `label` on the training examples and return the rest with a predicted `probability`.

    Categorical features are target-encoded as their positive rate in the training set, which keeps
    the model small for millions of merchants. Training examples use out-of-fold rates, with folds
    assigned by `unit`, to prevent target leakage. Labels of non-training examples are never used.
    With no training examples the probability is 0.5.
    """
    fold = when(is_training, pmod(xxhash64(unit), lit(_FOLDS)).cast("int"))
    examples = materialize(examples.withColumn("_fold", fold))
    train_filter = "_fold IS NOT NULL"
    total, positives = (
        examples.where(train_filter).agg(count("*"), count_if(label)).first()
    )
    global_rate = (positives + 1) / (total + 2)
    if positives in (0, total):
        return examples.where(f"NOT {train_filter}").withColumn(
            "probability", lit(global_rate)
        )

    encoded = examples
    for category in categories:
        rates = _target_encode_by_fold(
            examples.where(train_filter), category, label, global_rate
        )
        rate = coalesce(expr(f"_rates[coalesce(_fold, {_FOLDS})]"), lit(global_rate))
        encoded = salted_join(
            encoded, rates, category, "left", detect_hot_keys(examples, category)
        )
        encoded = encoded.withColumn(f"{category}_odds", log(rate / (1 - rate))).drop(
            "_rates"
        )
    encoded = checkpoint(encoded)
    features = [col(name) for name in (*numbers, *(f"{c}_odds" for c in categories))]
    regression = LogisticRegression(regParam=1e-3, tol=1e-4, family="binomial")
    model = regression.fit(
        encoded.where(train_filter).select(
            feature_vector(features), expr(f"double({label}) label")
        )
    )
    probability = 1 / (1 + exp(-linear_score(model, features)))
    return encoded.where(f"NOT {train_filter}").withColumn("probability", probability)


def _target_encode_by_fold(
    training: DataFrame, category: str, label: str, global_rate: float
) -> DataFrame:
    """Return each category value's smoothed out-of-fold rates, followed by its rate over all folds."""
    rates = [
        expr(
            f"""(count_if({label} AND _fold != {fold}) + {_PRIOR_EXAMPLES * global_rate:.17f}D)
                / (count_if(_fold != {fold}) + {_PRIOR_EXAMPLES})"""
        )
        for fold in range(_FOLDS + 1)
    ]
    return training.groupBy(category).agg(array(*rates).alias("_rates"))
