"""Train models on labelled records to predict posting roles, salaries and company sectors."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    log1p,
    percentile_approx,
    when,
)

from scrubline.functions.choices import commonest
from scrubline.functions.text import fold, null_if_placeholder, split_words
from scrubline.plans.learning import training
from scrubline.plans.learning.bayes import (
    classify_by_words,
    classify_tokens,
    fit_token_classifier,
)
from scrubline.plans.learning.training import (
    TRAIN,
    filter_subset,
    subset,
    prefix_tokens,
)
from scrubline.plans.postings.fields import (
    company_key,
    has_plausible_salary,
    salary_range_columns,
    with_company,
)
from scrubline.plans.postings.rules import MISSING_PLACEHOLDERS
from scrubline.plans.postings.tagging import get_latest_reviews
from scrubline.session import run_in_parallel
from scrubline.sources.readers import load, load_repartitioned
from scrubline.sources.scratch import materialize, resolve_output_folder
from scrubline.sources.writers import write_table

TITLE_WEIGHT = 3


def _with_role_tokens(postings_df: DataFrame) -> DataFrame:
    title_tokens = prefix_tokens("title", array_distinct(split_words("job_title")))
    tokens = concat(
        flatten(array_repeat(title_tokens, TITLE_WEIGHT)),
        array_distinct(split_words("job_description")),
    )
    return postings_df.withColumn("tokens", tokens)


def predict_roles(postings_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add ``predicted_role`` and ``confidence`` using a saved role model; both are null if the model is empty."""
    predictions_df = classify_tokens(
        _with_role_tokens(postings_df), "posting_id", model_df
    )
    return postings_df.join(
        predictions_df.withColumnRenamed("predicted", "predicted_role"),
        "posting_id",
        "left",
    )


def postings_learn_role(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on hand-labelled postings and predict roles for all, including titles that keyword rules misclassify.

    The model is saved as the table ``models/role/model`` for :func:`predict_roles`.
    """
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models/role"
    postings_df = load_repartitioned(spark, data_dir, "job_postings")
    reviews_df = get_latest_reviews(load(spark, data_dir, "posting_reviews"))
    split = subset("posting_id", isnotnull("reviewed_role"), "unlabelled")
    examples_df = _with_role_tokens(
        postings_df.join(
            filter_subset(reviews_df.select("*", split), TRAIN), "posting_id"
        )
    )
    train_df = materialize(
        examples_df.select(col("reviewed_role").alias("label"), "tokens")
    )
    model_df = write_table(
        fit_token_classifier(train_df), f"{model_dir}/model", replace=True
    )
    predictions_df = predict_roles(postings_df, model_df).join(
        reviews_df, "posting_id", "left"
    )
    scored_df = materialize(
        predictions_df.select(
            "posting_id", split, "reviewed_role", "predicted_role", "confidence"
        )
    )
    training.record_accuracy(
        scored_df,
        model_dir,
        "reviewed_role",
        "predicted_role",
        training.get_majority_class(train_df),
    )
    return scored_df


def _build_salary_tokens() -> Column:
    categorical_cols = ("size", "type_of_ownership", "industry", "sector", "revenue")
    categorical_tokens = array(
        *[concat_ws(":", lit(name), fold(name)) for name in categorical_cols]
    )
    return concat(
        categorical_tokens,
        *[
            prefix_tokens(name, array_distinct(split_words(name)))
            for name in ("job_title", "location")
        ],
    )


def _with_log_salary(df: DataFrame, train_count: int) -> DataFrame:
    """Add the predicted log salary as ``score``, using ridge regression refined by token and company effects."""
    ridge = LinearRegression(
        solver="normal",
        regParam=1 / train_count,
        standardization=False,
        predictionCol="score",
    )
    features_df = training.with_features(df.withColumn("label", log("stated_salary")))
    scored_df = materialize(
        ridge.fit(filter_subset(features_df, TRAIN))
        .transform(features_df)
        .select(*df.columns, "score")
    )
    residual = log("stated_salary") - col("score")
    for tokens in (col("tokens"), array("company")):
        scored_df = training.with_token_effects(
            scored_df, ["posting_id"], tokens, residual, lit(1), penalty=2
        )
    return scored_df


def postings_learn_salary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each posting's salary from its title, location and company, to impute missing or implausible values."""
    stated_salary = col("stated_salary")
    midpoint = (col("min_salary") + col("max_salary")) / 2
    postings_df = (
        load(spark, data_dir, "job_postings")
        .withColumns(salary_range_columns())
        .withColumns(
            {
                "stated_salary": when(has_plausible_salary(), midpoint),
                "tokens": _build_salary_tokens(),
            }
        )
    )
    split = subset("posting_id", stated_salary.isNotNull(), "impute")
    examples_df = materialize(
        postings_df.select(
            "posting_id", split, stated_salary, "tokens", company_key().alias("company")
        )
    )

    summary_df = filter_subset(examples_df, TRAIN).agg(
        count("*"),
        F.min(stated_salary),
        percentile_approx(stated_salary, 0.5),
        F.max(stated_salary),
    )
    train_count, train_min, train_median, train_max = summary_df.first()
    if train_min == train_max:
        predicted_salary = lit(train_min).cast("double")
    else:
        examples_df = _with_log_salary(examples_df, train_count)
        predicted_salary = greatest(
            lit(train_min), least(lit(train_max), F.round(exp("score"), 2))
        )

    scored_df = examples_df.select(
        "posting_id",
        "subset",
        stated_salary,
        predicted_salary.alias("predicted_salary"),
    )
    errors = {
        "mean_error": F.abs(col("predicted_salary") - stated_salary),
        "baseline_error": F.abs(stated_salary - train_median),
    }
    training.record_validation(
        scored_df, f"{resolve_output_folder(spark, output_dir)}/models/salary", errors
    )
    return scored_df


def _get_stated_sectors(postings_df: DataFrame) -> DataFrame:
    by_sector = postings_df.groupBy(
        "company",
        fold(null_if_placeholder("sector", MISSING_PLACEHOLDERS)).alias("sector"),
    )
    counts_df = by_sector.agg(
        count("*").alias("postings"), F.min("posting_id").alias("first_id")
    )
    companies_df = counts_df.groupBy("company").agg(
        commonest(col("sector"), col("postings")).alias("stated_sector"),
        F.min("first_id").alias("first_id"),
    )
    return companies_df.select(
        "company",
        subset("first_id", isnotnull("stated_sector"), "impute"),
        "stated_sector",
    )


def postings_learn_sector(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each company's sector from its job descriptions, to impute it for companies that never state one."""
    postings_df = with_company(load(spark, data_dir, "job_postings"))
    repartitioned_df = with_company(load_repartitioned(spark, data_dir, "job_postings"))
    words_df = repartitioned_df.select(
        "company", explode(array_distinct(split_words("job_description"))).alias("word")
    )
    companies_df, word_weights_df = run_in_parallel(
        spark,
        lambda: materialize(_get_stated_sectors(postings_df)),
        lambda: materialize(
            words_df.groupBy("company", "word").agg(log1p(count("*")).alias("weight"))
        ),
    )
    train_df = filter_subset(companies_df, TRAIN).select(
        "company", col("stated_sector").alias("label")
    )
    majority_class = training.get_majority_class(train_df)
    companies_df = companies_df.join(
        classify_by_words(word_weights_df, train_df, "company"), "company", "left"
    )
    predicted_sector = coalesce("predicted", lit(majority_class))
    scored_df = materialize(
        companies_df.select(
            "company",
            "subset",
            "stated_sector",
            predicted_sector.alias("predicted_sector"),
        )
    )
    model_dir = f"{resolve_output_folder(spark, output_dir)}/models/sector"
    training.record_accuracy(
        scored_df, model_dir, "stated_sector", "predicted_sector", majority_class
    )
    return scored_df
