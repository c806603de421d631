"""Mix data sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is first repeated in full as many times as its target allows. The remainder is filled with a
fixed-size sample: documents are ranked by the odds of a uniform draw divided by their inclusion odds,
then selected in order until their cumulative word count is closest to the remainder. The sampling plan
has one row per source, so applying it does not shuffle document text.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    log1p,
    nanvl,
    regexp_count,
    struct,
    try_divide,
    when,
)

from scrubline.llm.rows import (
    WORD_PATTERN,
    wrap_rows,
    text_or_empty,
    deterministic_uniform,
    unwrap_rows,
)
from scrubline.operators.joins import Lookup
from scrubline.operators.ordering import number_rows, with_running_total
from scrubline.sources.scratch import materialize

Weights = Callable[[DataFrame], DataFrame]


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Weights:
    """Return a function that assigns weights by source name. The ``None`` key matches the null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(float(default))))

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Return a function that assigns weights round-robin to sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        numbered = number_rows(
            sources.withColumn("unnamed", isnull("source")),
            ["unnamed", "source"],
            "number",
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("number") - 1) % len(weights)).cast("int")
        ]
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def favour_substance(row: Column, size: Column) -> Column:
    """Return a log-scaled sampling preference that mildly favors longer documents over fragments."""
    return log1p(size)


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    The total word budget is ``share`` times the corpus word count, allocated to sources by ``weights``.
    Each source is capped at ``max_repeats`` copies, and any excess is redistributed to the others by
    weight. Within a source, the probability of an extra copy is proportional to ``preference(row, size)``.
    """

    weights: Weights
    share: float = 1.0
    max_repeats: int = 3
    preference: Callable[[Column, Column], Column] = favour_substance
    seed: int = 0


def mix_report(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return doc_id, source, ``size``, ``source_size``, ``target``, ``copies`` and ``taken`` for each input row.

    Sizes, ``target`` and ``taken`` are word counts. A source's total ``taken`` is within half a document
    of its target. Rows with the same id and text share a random draw, so they get the same copy count
    and act as one large document in that bound.

    A null source is treated as its own source, and a null text has zero words. Documents with a null or
    non-positive preference are sampled last. Other columns are ignored. Empty input gives empty output.
    """
    inputs = materialize(_prepare_sampling_inputs(documents, config).drop("row"))
    sampled_words = (col("copies") * col("size")).alias("taken")
    with_copies = _with_copy_counts(inputs, _build_sampling_plan(inputs, config))
    return with_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def mix_documents(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mixed dataset, with each input row repeated unchanged per its ``copies`` in :func:`mix_report`."""
    inputs = _prepare_sampling_inputs(documents, config)
    with_copies = _with_copy_counts(
        inputs, _build_sampling_plan(materialize(inputs.drop("row")), config)
    )
    return unwrap_rows(
        with_copies.select(
            "row", explode(array_repeat(lit(True), col("copies").cast("int")))
        )
    )


def _prepare_sampling_inputs(documents: DataFrame, config: MixConfig) -> DataFrame:
    rows = wrap_rows(
        documents,
        doc_id=col("doc_id"),
        source=col("source"),
        size=regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long"),
        draw=deterministic_uniform(lit(config.seed), "doc_id", "text"),
    )
    preference = config.preference(col("row"), col("size")).cast("double")
    return rows.withColumn(
        "preference", greatest(nanvl(preference, lit(0.0)), lit(0.0))
    )


def _compute_source_targets(inputs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target, full repeats, remaining words and sampling rate per unit of preference."""
    size = col("source_size")
    weight = col("weight")
    totals = F.sum("size").alias("source_size"), F.sum(
        col("size") * col("preference")
    ).alias("preferred")
    sources = materialize(config.weights(inputs.groupBy("source").agg(*totals)))
    uncapped_target = greatest(weight, lit(0.0)) * _words_per_weight(sources, config)
    return (
        sources.withColumn(
            "target", least((size * config.max_repeats).cast("double"), uncapped_target)
        )
        .withColumn("whole", coalesce(floor(try_divide("target", size)), lit(0)))
        .withColumn("remainder", col("target") - col("whole") * size)
        .withColumn("rate", coalesce(try_divide("remainder", "preferred"), lit(0.0)))
        .drop("weight", "preferred")
    )


def _words_per_weight(sources: DataFrame, config: MixConfig) -> float:
    """Return the word budget per unit of weight for sources below the repeat cap.

    Sources reach the cap in order of their size-to-weight ratio. The correct number of capped sources
    is the one that maximizes the budget per unit of weight for the rest.
    """
    size = col("source_size")
    weight = col("weight")
    weighted = sources.filter(weight > 0).withColumn("room", size / weight)
    cumulative = with_running_total(weighted, ["room", "source"], size, "size_so_far")
    cumulative = with_running_total(
        cumulative, ["room", "source"], weight, "weight_so_far", total="all_weight"
    )
    budget = sources.agg(F.sum(size)).scalar() * float(config.share)
    remaining_words = budget - (col("size_so_far") - size) * config.max_repeats
    remaining_weight = col("all_weight") - col("weight_so_far") + weight
    return cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0


def _pareto_rank() -> Column:
    """Return the Pareto sort key. Documents with inclusion probability 1 sort first, and the draw breaks ties."""
    probability = least(col("rate") * col("preference"), lit(1.0))
    draw = col("draw")
    odds_ratio = coalesce(
        try_divide(draw / (1 - draw) * (1 - probability), probability),
        lit(float("inf")),
    )
    return struct(odds_ratio.alias("quotient"), draw)


def _build_sampling_plan(inputs: DataFrame, config: MixConfig) -> Lookup:
    """Build a per-source lookup of the target, the number of full repeats and the cutoff rank for an extra copy."""
    targets = Lookup(_compute_source_targets(inputs, config), ["source"])
    by_rank = targets.join(inputs).groupBy(
        *targets.table.columns, _pareto_rank().alias("rank")
    )
    word_counts = by_rank.agg(F.sum("size").alias("words"))
    cumulative = with_running_total(
        word_counts, ["rank"], col("words"), "so_far", ["source"]
    )
    reduces_error = col("so_far") - col("words") / 2 < col("remainder")
    cutoff_rank = F.max(when(reduces_error, col("rank"))).alias("last_rank")
    return Lookup(
        cumulative.groupBy(*targets.table.columns).agg(cutoff_rank), ["source"]
    )


def _with_copy_counts(inputs: DataFrame, plan: Lookup) -> DataFrame:
    extra_copy = when(_pareto_rank() <= col("last_rank"), 1).otherwise(0)
    return plan.join(inputs).withColumn("copies", col("whole") + extra_copy)
