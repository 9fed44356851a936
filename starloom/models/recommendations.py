"""Product recommendations from a latent class model of user purchases.

The model is a mixture of multinomials fitted by expectation maximisation (EM): each latent class
(`taste`) is a distribution over products, and each user has a membership probability per class.
Every iteration is a join and an aggregation over the purchases, so unlike all-pairs user-item or
item-item scoring, the cost is linear in the number of purchases.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    count_if,
    desc,
    expr,
    lit,
    posexplode,
    row_number,
)

from starloom.cleaning.feeds import RawFeeds
from starloom.models.orders import CUTOFF_DAY
from starloom.operators.ordering import add_group_row_number
from starloom.operators.skew import detect_hot_keys, salted_join
from starloom.sources.tables import materialize

NUM_LATENT_CLASSES = 16
# EM stops once an iteration improves the mean log-likelihood per purchase by less than this.
_TOLERANCE = 0.02
# Number of pseudo-purchases used to smooth each class towards overall product popularity.
_PRIOR_PURCHASES = 200
# Beyond roughly this many purchases a user's weight grows only logarithmically, so that a
# reseller cannot dominate a class.
_INFLUENCE_SCALE = 30
# Purchases aren't independent; tempering the likelihood keeps memberships from converging early.
_EVIDENCE_WEIGHT = 0.7


def recommend_products(
    spark: SparkSession, input_dir: str, cutoff: date = CUTOFF_DAY, places: int = 10
) -> DataFrame:
    """Recommend the top `places` unpurchased products to each user who ordered before `cutoff`."""
    feeds = RawFeeds(spark, input_dir)
    orders = feeds.clean("orders").where(col("transaction_date") < cutoff)
    buyers = orders.select("order_id", "user_id").distinct()
    lines = feeds.clean("line_products").select("order_id", "product_id")
    if line_hot_keys := feeds.hot("line_products"):
        # Deduplicate first, or a hot order's duplicate lines would fan out across all its buyers.
        lines = lines.distinct()
    purchases = salted_join(
        lines, buyers, "order_id", "inner", line_hot_keys, feeds.hot("orders")
    )
    return recommend(
        materialize(purchases.select("user_id", "product_id").distinct()), places
    )


def recommend(
    purchases: DataFrame, places: int, tastes: int = NUM_LATENT_CLASSES
) -> DataFrame:
    """Rank each user's unpurchased products by their score in the user's most likely class.

    `purchases` must be materialized and deduplicated. For a user with n purchases, the class's top
    n + `places` products always include `places` unpurchased ones, if that many exist.
    """
    model = _LatentClassModel(purchases, tastes)
    products = model.fit()
    scores = products.select(
        "product_id", posexplode(model.all_tastes).alias("taste", "score")
    )
    rankings = add_group_row_number(
        scores.withColumn("rarity", -col("score")),
        ["taste"],
        ["rarity", "product_id"],
        "rank",
    )
    # Nearly all users join to the top ranks of a few classes, so this join key is skewed.
    join_key = expr(f"rank * {tastes} + taste")
    ranks = expr(f"explode(sequence(1L, purchases + {places}))")
    user_ranks = materialize(model.likeliest_tastes(products)).withColumn("rank", ranks)
    ranked_products = materialize(
        rankings.select(join_key.alias("slot"), "product_id", "score")
    )
    return (
        salted_join(user_ranks.withColumn("slot", join_key), ranked_products, "slot")
        .join(purchases, ["user_id", "product_id"], "left_anti")
        .withColumn(
            "place", row_number().over(Window.partitionBy("user_id").orderBy("rank"))
        )
        .where(f"place <= {places}")
        .select("user_id", "place", "product_id", "score")
    )


class _LatentClassModel:
    """Multinomial mixture model whose user and product DataFrames have one column per class."""

    def __init__(self, purchases: DataFrame, tastes: int):
        self._purchases = purchases
        self._tastes = [f"taste_{index}" for index in range(tastes)]
        self._hot = {
            key: detect_hot_keys(purchases, key) for key in ("user_id", "product_id")
        }
        self.all_tastes = array(*self._tastes)

    def fit(self) -> DataFrame:
        """Run EM to convergence and return each product's probability under each class."""
        products = self._product_chances(self._seeded_users())
        score = -math.inf
        weights = {
            c: expr(f"exp({_EVIDENCE_WEIGHT} * ({c} - best))") for c in self._tastes
        }
        log_lik = f"best + ln({' + '.join(self._tastes)}) / {_EVIDENCE_WEIGHT}"
        while True:
            evidence = self._evidence(products).withColumn(
                "best", array_max(self.all_tastes)
            )
            users = materialize(evidence.withColumns(weights))
            prev_score = score
            score = users.selectExpr(f"avg(({log_lik}) / purchases)").first()[0]
            if score is None or score - prev_score < _TOLERANCE:
                return products
            products = self._product_chances(users)

    def likeliest_tastes(self, products: DataFrame) -> DataFrame:
        """Return each user's purchase count (`purchases`) and most likely class (`taste`)."""
        class_id = (
            array_position(self.all_tastes, array_max(self.all_tastes)).cast("int") - 1
        )
        return self._evidence(products).select(
            "user_id", "purchases", class_id.alias("taste")
        )

    def _seeded_users(self) -> DataFrame:
        """Initialise user weights, seeding each class with the buyers of one top product."""
        buyer_counts = self._purchases.groupBy("product_id").count()
        seeds = buyer_counts.orderBy(desc("count"), "product_id").take(
            len(self._tastes)
        )
        weights = [
            count_if(col("product_id") == product) / count for product, count in seeds
        ]
        weights += [lit(0.0)] * (len(self._tastes) - len(seeds))
        # The epsilon gives uniform membership to users who bought no seed product.
        return self._per_user(self._purchases, (weight + 1e-30 for weight in weights))

    def _evidence(self, products: DataFrame) -> DataFrame:
        """Compute the log-likelihood of each user's purchases under each class."""
        log_likelihoods = (expr(f"sum(ln({column}))") for column in self._tastes)
        return self._per_user(
            self._purchases_with(products, "product_id"), log_likelihoods
        )

    def _product_chances(self, users: DataFrame) -> DataFrame:
        """Estimate smoothed product probabilities per class from the user weights (M-step)."""
        influence = (
            f"log1p(purchases / {_INFLUENCE_SCALE}) * {_INFLUENCE_SCALE} / purchases"
        )
        users = users.selectExpr(
            "*",
            f"{influence} AS influence",
            f"{influence} / ({' + '.join(self._tastes)}) AS unit",
        )
        counts = materialize(
            self._purchases_with(users, "user_id")
            .groupBy("product_id")
            .agg(
                F.sum("influence").alias("overall"),
                *(expr(f"sum(unit * {column}) AS {column}") for column in self._tastes),
            )
        )
        totals = counts.selectExpr(
            *(f"nvl(sum({c}), 1) {c}" for c in counts.columns[1:])
        ).first()
        prior = f"overall * {_PRIOR_PURCHASES} / {totals.overall}D"
        return counts.selectExpr(
            "product_id",
            *(
                f"({c} + {prior}) / {totals[c] + _PRIOR_PURCHASES}D AS {c}"
                for c in self._tastes
            ),
        )

    def _purchases_with(self, lookup: DataFrame, key: str) -> DataFrame:
        return salted_join(self._purchases, lookup, key, hot_left=self._hot[key])

    def _per_user(self, df: DataFrame, aggregates: Iterable[Column]) -> DataFrame:
        aliased = [
            aggregate.alias(column)
            for aggregate, column in zip(aggregates, self._tastes)
        ]
        return df.groupBy("user_id").agg(F.count("*").alias("purchases"), *aliased)
