"""Detect the license of every file in a directory tree using only built-in Spark functions.

Headers and license files are matched to templates by the cosine similarity of their sparse TF-IDF
vectors, computed with a join on terms. A file that declares no license inherits one from the nearest
ancestor directory with a license file, resolved with a join on ancestor paths.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    exists,
    explode,
    greatest,
    inline,
    lit,
    log,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from scrubline.llm.license_templates import LICENSE_TEXTS
from scrubline.llm.rows import wrap_rows, text_or_empty, unwrap_rows
from scrubline.operators.joins import Lookup, lookup_join
from scrubline.sources.scratch import materialize

UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)(un)?(licen[cs]e|copying)([-_][^/]*|\.(txt|md|rst|lesser))?$"
)
# A passage is treated as a license notice if it contains any of these substrings.
_NOTICE_KEYWORDS = (
    "licens",
    "licenc",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "domain",
)
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*+\n"
_TERM_PATTERN = r"\p{L}++|[0-9]++(?:\.[0-9]++)?"
_YEAR_PATTERN = r"\b(19|20)[0-9]{2}\b"


def license_templates(
    spark: SparkSession, license_texts: Mapping[str, Sequence[str]] = LICENSE_TEXTS
) -> DataFrame:
    """Return a (license, text) row for each reference text and for each license's SPDX tag."""
    rows = [
        struct(lit(spdx_id).alias("license"), lit(text).alias("text"))
        for spdx_id, texts in license_texts.items()
        for text in (*texts, f"SPDX-License-Identifier: {spdx_id}")
    ]
    return spark.range(1, numPartitions=1).select(inline(array(*rows)))


def scan_licenses(
    files: DataFrame, templates: DataFrame | None = None, min_cosine: float = 0.7
) -> DataFrame:
    """Add ``license``, ``cosine``, ``inherited`` and ``stated_in`` (the declaring file's path) to (path, text) rows.

    Every line and paragraph containing a notice keyword is scored, regardless of its position. License
    files are also scored as a whole. If a file or directory has several matches, the one covering the
    most template text is chosen, so a BSD notice outranks its own "All rights reserved" line. Ties go
    to the license name that sorts last. An unmatched license file yields ``NOASSERTION`` and still
    overrides licenses from ancestor directories.

    A null text declares no license, and a null path inherits none. If no license is found, ``inherited``
    is false and the other three columns are null. All rows are preserved, and duplicate rows get the
    same result. Input columns are preserved unless they share a name with one of the four new columns.
    """
    directory = array_join(
        array_remove(split(regexp_replace("path", "(^|/)[^/]*+$", ""), "/"), ""), "/"
    )
    rows = wrap_rows(
        files,
        path=col("path"),
        directory=directory,
        text=text_or_empty(),
        version=xxhash64("text"),
    )
    templates = (
        license_templates(files.sparkSession) if templates is None else templates
    )
    matches = materialize(_match_license_notices(rows, templates, min_cosine))

    declared = Lookup(
        matches.select("path", "version", col("match").alias("own")),
        ["path", "version"],
        stored=True,
    )
    inherited = _resolve_inherited_licenses(
        rows.select("directory").distinct(), matches
    )
    resolved = lookup_join(declared.join(rows), inherited, ["directory"])
    match = coalesce("own", "inheritance")
    return unwrap_rows(
        resolved,
        license=match["license"],
        cosine=match["cosine"],
        inherited=col("own").isNull() & match.isNotNull(),
        stated_in=match["path"],
    )


def _is_notice(lower_text: Column) -> Column:
    return greatest(*[lower_text.contains(keyword) for keyword in _NOTICE_KEYWORDS])


def _match_license_notices(
    rows: DataFrame, templates: DataFrame, min_cosine: float
) -> DataFrame:
    """Return the best ``match`` per file. Unmatched files are omitted unless they are license files."""
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN)
    text = col("text")
    # Use a higher-order function so Spark lowercases each text once rather than once per keyword.
    candidates = rows.drop("row").filter(
        is_license_file | exists(array(lower(text)), _is_notice)
    )
    segments = F.filter(
        concat(split(text, "\n"), split(text, _PARAGRAPH_BREAK_PATTERN)), _is_notice
    )
    passages = array_distinct(
        when(is_license_file, array_append(segments, text)).otherwise(segments)
    )
    notices = candidates.withColumn("text", lower(text)).withColumn(
        "text", explode(passages)
    )
    notices = materialize(notices.withColumn("passage", xxhash64("text")))

    matches = _find_nearest_templates(
        notices.dropDuplicates(["passage"]), templates
    ).filter(col("cosine") >= min_cosine)
    declarations = lookup_join(notices, matches, ["passage"]).filter(
        is_license_file | col("license").isNotNull()
    )
    match = struct(
        "evidence",
        coalesce("license", lit(UNRECOGNISED)).alias("license"),
        "cosine",
        "path",
    )
    return declarations.groupBy("path", "directory", "version").agg(
        F.max(match).alias("match")
    )


def _term_frequencies(texts: DataFrame, *key_cols: str) -> DataFrame:
    """Compute log-scaled term frequencies per text, after removing years and normalizing "licence" to "license"."""
    cleaned = replace(
        regexp_replace(lower("text"), _YEAR_PATTERN, ""), lit("licenc"), lit("licens")
    )
    terms = texts.select(
        *key_cols,
        explode(regexp_extract_all(cleaned, lit(_TERM_PATTERN), 0)).alias("term"),
    )
    return terms.groupBy(*key_cols, "term").agg((1 + log(count("*"))).alias("tf"))


def _find_nearest_templates(passages: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the most similar template per passage. IDF is computed over licenses and is highest for unseen terms."""
    corpus = (
        templates.select(
            "license", "text", xxhash64("license", "text").alias("template")
        )
        .dropna()
        .distinct()
    )
    num_licenses = corpus.select("license").distinct().count()
    doc_freq = size(collect_set("license").over(Window.partitionBy("term")))

    def idf(frequency: Column) -> Column:
        return 1 + log((1 + num_licenses) / (1 + frequency))

    tf_idf = col("tf") * coalesce("idf", idf(lit(0)))
    vectors = (
        _term_frequencies(corpus, "license", "template")
        .withColumn("idf", idf(doc_freq))
        .withColumn("weight", tf_idf)
    )
    vectors = vectors.withColumn(
        "length", sqrt(F.sum(col("weight") ** 2).over(Window.partitionBy("template")))
    )
    postings = collect_list(struct("license", "template", "weight", "length")).alias(
        "postings"
    )
    term_index = vectors.groupBy("term", "idf").agg(postings)

    terms = lookup_join(
        _term_frequencies(passages, "passage"), term_index, ["term"]
    ).withColumn("own_weight", tf_idf)
    norms = terms.groupBy("passage").agg(
        sqrt(F.sum(col("own_weight") ** 2)).alias("own_length")
    )
    shared_terms = terms.select("passage", "own_weight", inline("postings"))
    by_pair = shared_terms.groupBy("passage", "license", "template", "length")
    dot_products = by_pair.agg(
        F.sum(col("own_weight") * col("weight")).alias("product")
    ).join(norms, "passage")
    # Round so that floating-point summation order does not affect tie-breaking.
    cosine = F.round(col("product") / col("length") / col("own_length"), 6)
    match = struct(
        cosine.alias("cosine"),
        "license",
        F.round(cosine**2 * col("length"), 6).alias("evidence"),
    )
    return (
        dot_products.groupBy("passage")
        .agg(F.max(match).alias("best"))
        .select("passage", "best.*")
    )


def _resolve_inherited_licenses(
    directories: DataFrame, matches: DataFrame
) -> DataFrame:
    """For each directory, return the match from its nearest ancestor (including itself) that has a license file."""
    declared = matches.filter(col("path").rlike(_LICENSE_FILE_PATTERN)).groupBy(
        col("directory").alias("ancestor")
    )
    parts = array_remove(split("directory", "/"), "")
    prefixes = transform(
        sequence(lit(0), array_size(parts)),
        lambda n: array_join(F.slice(parts, 1, n), "/"),
    )
    ancestors = directories.select(
        "directory", posexplode(prefixes).alias("depth", "ancestor")
    )
    licensed_ancestors = lookup_join(
        ancestors, declared.agg(F.max("match").alias("match")), ["ancestor"], "inner"
    )
    return licensed_ancestors.groupBy("directory").agg(
        max_by("match", "depth").alias("inheritance")
    )
