"""Shared utilities for imputation models: train/test split, token features and validation metrics."""

from collections.abc import Mapping, Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    explode,
    lit,
    size,
    struct,
    transform,
)

from scrubline.functions.choices import commonest, first_match
from scrubline.operators.joins import lookup_join
from scrubline.sources.scratch import materialize
from scrubline.sources.writers import write_table

TRAIN, TEST = "train", "test"

_NUM_HASHED_FEATURES = 1024


def subset(key: str, is_labeled: Column, unlabeled_subset: str) -> Column:
    """Split rows into train and test (keys divisible by 5); unlabeled rows go to ``unlabeled_subset``."""
    return first_match(
        [(unlabeled_subset, ~is_labeled), (TEST, col(key) % 5 == 0)], TRAIN
    ).alias("subset")


def filter_subset(df: DataFrame, name: str) -> DataFrame:
    """Return the rows that :func:`subset` assigned to the named subset."""
    return df.filter(col("subset") == name)


def prefix_tokens(prefix: str, tokens: Column) -> Column:
    """Prefix tokens with their field, so that the same word in two fields produces two features."""
    return transform(tokens, lambda token: concat(lit(f"{prefix}:"), token))


def get_majority_class(train_df: DataFrame) -> str | None:
    """Return the most frequent ``label`` (the smallest on ties), or None if there are no rows."""
    return (
        train_df.groupBy("label")
        .count()
        .agg(commonest(col("label"), col("count")))
        .first()[0]
    )


def with_features(df: DataFrame) -> DataFrame:
    """Hash ``tokens`` into ``features``, each twice so that a regression can distinguish tokens that collide once."""
    doubled = df.withColumn(
        "_hashed", concat("tokens", prefix_tokens("again", col("tokens")))
    )
    return HashingTF(
        numFeatures=_NUM_HASHED_FEATURES, inputCol="_hashed", outputCol="features"
    ).transform(doubled)


def with_token_effects(
    df: DataFrame,
    key_columns: Sequence[str],
    tokens: Column,
    gradient: Column,
    hessian: Column,
    penalty: float,
) -> DataFrame:
    """Fit one effect per token to the current residuals and add the effects to each row's ``score``.

    Effects are stored in a table, so every token gets its own regardless of frequency or vocabulary size.
    Each is a Newton step on the negative training loss, whose first and second derivatives are ``gradient``
    and ``hessian``. Steps are damped so that all of a row's tokens can be updated simultaneously. Rows with
    equal ``key_columns`` must have equal tokens.
    """
    token_rows = df.withColumns(
        {"_key": struct(*key_columns), "_stiffness": hessian * size(tokens)}
    )
    token_rows = token_rows.withColumn("token", explode(tokens))
    effect = (F.sum(gradient) / (F.sum("_stiffness") + penalty)).alias("effect")
    effects = filter_subset(token_rows, TRAIN).groupBy("token").agg(effect)
    matched = lookup_join(
        token_rows.select("_key", "token").distinct(), effects, ["token"]
    )
    score_updates = matched.groupBy("_key").agg(
        coalesce(F.sum("effect"), lit(0.0)).alias("gain")
    )
    joined = df.withColumn("_key", struct(*key_columns)).join(score_updates, "_key")
    return materialize(
        joined.withColumn("score", col("score") + col("gain")).select(*df.columns)
    )


def record_validation(
    scored: DataFrame,
    folder: str,
    metrics: Mapping[str, Column],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> None:
    """Write the test-set means of the model and baseline ``metrics`` to ``validation`` under ``folder``."""
    row_weight = lit(1 if weight is None else weight)
    means = [
        (F.sum(metric.cast("double") * row_weight) / F.sum(row_weight)).alias(name)
        for name, metric in metrics.items()
    ]
    report = (
        filter_subset(scored, TEST)
        .groupBy(*by)
        .agg(coalesce(F.sum(row_weight), lit(0)).alias("test_rows"), *means)
    )
    write_table(report, f"{folder}/validation", replace=True)


def record_accuracy(
    scored: DataFrame,
    folder: str,
    label_col: str,
    prediction_col: str,
    majority_class: str | None,
) -> None:
    """Record the test-set accuracy of the model and of the majority-class baseline."""
    label = col(label_col)
    record_validation(
        scored,
        folder,
        {
            "accuracy": label == col(prediction_col),
            "baseline_accuracy": label == majority_class,
        },
    )
