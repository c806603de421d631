"""Predict which of two equally priced items was ordered."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    exp,
    greatest,
    least,
    lit,
    log,
    month,
    nullif,
    rint,
    when,
)

from scrubline.functions.dates import date_literal
from scrubline.functions.text import fold, lookup
from scrubline.operators.joins import Lookup
from scrubline.operators.missing import with_required_columns
from scrubline.plans.cafe.rules import AMBIGUOUS_ITEMS, DEFAULT_RULES, PAIR_BY_ITEM
from scrubline.plans.learning import training
from scrubline.plans.learning.training import TRAIN, filter_subset, subset
from scrubline.sources.readers import load
from scrubline.sources.scratch import materialize, resolve_output_folder

FEATURE_COLUMNS = ["pair", "season", "place", "payment", "portions"]

_LARGE_QUANTITY = 6
_PROBABILITY_EPSILON = 1e-4


def _get_pair_item(index: int) -> Column:
    return lookup(
        "pair", {pair: items[index] for pair, items in AMBIGUOUS_ITEMS.items()}
    )


def _build_pair_examples(ledger_df: DataFrame) -> DataFrame:
    """Return the features and subset of orders in the two ambiguous pairs; ``label`` is 1 for a pair's first item."""
    known_date = nullif(
        col("transaction_date"), date_literal(DEFAULT_RULES.fallback_date)
    )
    quantity_bucket = when(col("quantity") >= _LARGE_QUANTITY, _LARGE_QUANTITY).when(
        col("quantity") < 0, -1
    )
    pair_orders_df = with_required_columns(ledger_df, pair=lookup("item", PAIR_BY_ITEM))
    return pair_orders_df.select(
        "id",
        "pair",
        month(known_date).alias("season"),
        fold("location").alias("place"),
        fold("payment_method").alias("payment"),
        quantity_bucket.otherwise(rint("quantity")).cast("int").alias("portions"),
        subset("id", fold("item") != col("pair"), "resolve"),
        (fold("item") == _get_pair_item(0)).cast("double").alias("label"),
    )


def _log_loss(probability: Column) -> Column:
    return -log(when(col("label") == 1, probability).otherwise(1 - probability))


def _clip_probability(probability: Column) -> Column:
    return greatest(
        lit(_PROBABILITY_EPSILON),
        least(lit(1 - _PROBABILITY_EPSILON), F.round(probability, 4)),
    )


def _predict_first_item_probabilities(
    counts_df: DataFrame, train_count: int
) -> DataFrame:
    """Predict ``first_probability`` for each feature combination.

    Every feature is prefixed with its pair, so the pairs are modelled independently.
    """
    if not train_count:
        return counts_df.select(
            *FEATURE_COLUMNS, lit(0.5).alias("first_probability")
        ).distinct()
    tokens = array(
        *[concat_ws(":", "pair", lit(name), name) for name in FEATURE_COLUMNS]
    )
    features_df = training.with_features(counts_df.withColumn("tokens", tokens))
    regression = LogisticRegression(
        family="binomial",
        weightCol="count",
        regParam=1 / train_count,
        fitIntercept=False,
        standardization=False,
        tol=1e-4,
    )
    predictions_df = regression.fit(filter_subset(features_df, TRAIN)).transform(
        features_df
    )
    scored_df = materialize(
        predictions_df.select(
            *counts_df.columns, vector_to_array(col("rawPrediction"))[1].alias("score")
        )
    )
    probability = 1 / (1 + exp(-col("score")))
    weight = col("count")
    gradient = weight * (col("label") - probability)
    hessian = weight * probability * (1 - probability)
    refined_df = training.with_token_effects(
        scored_df, FEATURE_COLUMNS, tokens, gradient, hessian, penalty=1
    )
    return refined_df.groupBy(*FEATURE_COLUMNS).agg(
        _clip_probability(F.max(probability)).alias("first_probability")
    )


def ledger_learn_ambiguous_item(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Resolve "juice or cake" and "smoothie or sandwich" from month, location, payment method and quantity.

    Orders are pre-aggregated by feature combination, so the logistic regression is trained and
    validated on a table that doesn't grow with the ledger.
    """
    orders_df = _build_pair_examples(load(spark, data_dir, "cafe_ledger"))
    counts_df = materialize(
        orders_df.groupBy(*FEATURE_COLUMNS, "subset", "label").count()
    )
    weight = col("count")
    by_pair = filter_subset(counts_df, TRAIN).groupBy("pair")
    pair_stats = by_pair.agg(
        F.sum(weight).alias("orders"), F.sum(weight * col("label")).alias("firsts")
    ).collect()
    probability_lookup = Lookup(
        _predict_first_item_probabilities(
            counts_df, sum(row.orders for row in pair_stats)
        ),
        FEATURE_COLUMNS,
    )

    base_rate = lookup(
        "pair", {row.pair: row.firsts / row.orders for row in pair_stats}
    )
    losses = {
        "log_loss": _log_loss(col("first_probability")),
        "baseline_log_loss": _log_loss(
            _clip_probability(coalesce(base_rate, lit(0.5)))
        ),
    }
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models/ambiguous_item"
    training.record_validation(
        probability_lookup.join(counts_df),
        model_dir,
        losses,
        by=["pair"],
        weight=weight,
    )
    predicted_item = when(col("first_probability") >= 0.5, _get_pair_item(0)).otherwise(
        _get_pair_item(1)
    )
    return probability_lookup.join(orders_df).select(
        "id",
        "pair",
        "subset",
        "first_probability",
        predicted_item.alias("predicted_item"),
    )
