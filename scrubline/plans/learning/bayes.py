"""Naive Bayes text classifiers, trained with aggregations and applied with joins.

A model is a table with one row per observed (token, class) pair, so there is no limit on vocabulary
size or the number of classes. Training is non-iterative and deterministic.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count_distinct,
    desc,
    exp,
    explode,
    greatest,
    lit,
    log,
    log1p,
    struct,
    when,
)

from scrubline.operators.joins import Lookup, lookup_join
from scrubline.sources.scratch import materialize

# A token is informative once its counts vary across classes about _SIGNIFICANCE times as much as expected by chance.
# Even then, the class priors get _CAUTION times as much weight as its counts.
_SIGNIFICANCE, _CAUTION = 3.5, 4
# Tokens in a document aren't independent, so their summed weights are scaled down by this factor.
_EVIDENCE_SHARE = 0.25
_SMOOTHING = 0.1


def fit_token_classifier(train_df: DataFrame) -> DataFrame:
    """Fit a model on examples with ``tokens`` and a ``label``, returning a ``weight`` per token and class.

    Each row also has its class's ``prior``. The row with a null token holds the majority class.
    """
    count = col("count")
    prior = col("prior")
    token_window = Window.partitionBy("token")
    priors = Lookup(
        train_df.groupBy("label").agg(
            (F.count("*") / max(train_df.count(), 1)).alias("prior")
        ),
        ["label"],
    )
    token_counts_df = (
        train_df.select("label", explode(array_distinct("tokens")).alias("token"))
        .groupBy("token", "label")
        .count()
    )
    total = F.sum(count).over(token_window)
    # Under independence, Pearson's chi-squared statistic has mean (classes - 1), regardless of token frequency.
    reduced_chi2 = (
        F.sum(count * count / prior).over(token_window) / total - total
    ) / max(priors.table.count() - 1, 1)
    informativeness = (reduced_chi2 / _SIGNIFICANCE) ** 4
    weight = log1p(
        count / prior * informativeness / (total + _CAUTION * informativeness)
    )
    model_df = priors.join(token_counts_df).select(
        "token", "label", F.round(weight, 9).alias("weight"), prior
    )
    majority_class_df = (
        priors.table.orderBy(desc(prior), "label")
        .limit(1)
        .withColumn("weight", lit(0.0))
    )
    return model_df.unionByName(majority_class_df, allowMissingColumns=True)


def classify_tokens(
    documents_df: DataFrame, key: str, model_df: DataFrame
) -> DataFrame:
    """Classify ``tokens`` per ``key``, returning the ``predicted`` class and its probability as ``confidence``."""
    tokens_df = documents_df.select(
        key, explode(array_append("tokens", lit(None).cast("string"))).alias("token")
    )
    by_class = (
        Lookup(model_df, ["token"], stored=True)
        .join(tokens_df, how="inner")
        .groupBy(key, "label", "prior")
    )
    scores_df = by_class.agg(
        F.round(log("prior") + _EVIDENCE_SHARE * F.sum("weight"), 6).alias("score")
    )
    by_document = scores_df.withColumn(
        "top", F.max("score").over(Window.partitionBy(key))
    ).groupBy(key, "top")
    # Classes that share no token with a document have no row here and contribute only their prior.
    unmatched_mass = greatest(1 - F.sum("prior"), lit(0.0)) * exp(-col("top"))
    confidence = F.round(
        1 / (F.sum(exp(col("score") - col("top"))) + unmatched_mass), 6
    )
    best_label = F.min(when(col("score") == col("top"), col("label")))
    return by_document.agg(
        best_label.alias("predicted"), confidence.alias("confidence")
    ).drop("top")


def classify_by_words(
    word_weights_df: DataFrame, labels_df: DataFrame, key: str
) -> DataFrame:
    """Return the ``predicted`` class of each document that shares a word with the labelled documents.

    ``word_weights_df`` has a ``word`` and its ``weight`` per document ``key``; ``labels_df`` gives some
    documents a ``label``. In this long format, a large document (e.g. all of a company's postings) never
    has to fit into a vector. Among the classes that share a word with the document, the one whose complement
    fits worst is chosen (complement naive Bayes, Rennie et al., 2003), which avoids bias towards large classes.
    """
    mass, weight = col("mass"), col("weight")
    labelled_df = lookup_join(word_weights_df, labels_df, [key], "inner")
    mass_df = labelled_df.groupBy("word", "label").agg(F.sum(weight).alias("mass"))
    mass_df = materialize(
        mass_df.withColumn(
            "word_mass", F.sum(mass).over(Window.partitionBy("word")) + _SMOOTHING
        )
    )
    total_mass = mass_df.agg(F.sum(mass) + _SMOOTHING * count_distinct("word")).scalar()
    # Change in the log counts, per word and overall, when a class is excluded to form its complement.
    word_deltas_df = mass_df.select(
        "word", "label", log1p(-mass / col("word_mass")).alias("word_fall")
    )
    class_stats_df = mass_df.groupBy("label").agg(F.sum(mass).alias("mass"))
    class_stats_df = class_stats_df.select(
        "label", log1p(-mass / total_mass).alias("total_fall")
    )

    matched_df = Lookup(word_deltas_df, ["word"], stored=True).join(
        word_weights_df, how="inner"
    )
    doc_deltas_df = matched_df.groupBy(key, "label").agg(
        F.sum(weight * col("word_fall")).alias("fall")
    )
    in_vocab_df = lookup_join(
        word_weights_df, mass_df.select("word").distinct(), ["word"], "left_semi"
    )
    doc_stats_df = lookup_join(doc_deltas_df, class_stats_df, ["label"]).join(
        in_vocab_df.groupBy(key).agg(F.sum(weight).alias("length")), key
    )
    complement_score = F.round(col("fall") - col("length") * col("total_fall"), 6)
    return doc_stats_df.groupBy(key).agg(
        F.min(struct(complement_score, "label"))["label"].alias("predicted")
    )
