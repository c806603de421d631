from collections import Counter, defaultdict
from dataclasses import replace

import pytest
from pyspark.sql.functions import when

from scrubline.llm import jobs
from scrubline.llm.mixing import MixConfig, mix_documents, mix_report, named_weights
from scrubline.llm.tables import load_documents
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_sorted_rows


def count_words(text):
    return len((text or "").encode().split())


def expected_capped_targets(source_sizes):
    """Allocate the budget by weight, redistributing the excess from capped sources until none exceeds its cap."""
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: [5, 2, 1][index % 3] for index, name in enumerate(names)}
    capped = {}
    while True:
        remaining_budget, uncapped = (
            source_sizes.total() - sum(capped.values()),
            weights.keys() - capped.keys(),
        )
        allocations = {
            name: remaining_budget
            * weights[name]
            / sum(weights[other] for other in uncapped)
            for name in uncapped
        }
        if not (
            newly_capped := {
                name: 3 * source_sizes[name]
                for name in uncapped
                if allocations[name] > 3 * source_sizes[name]
            }
        ):
            return allocations | capped
        capped |= newly_capped


def assert_matches_mixture_targets(report_rows, input_rows):
    source_sizes = Counter()
    sampled_sizes = Counter()
    doc_sizes = defaultdict(Counter)
    for doc_id, text, source in input_rows:
        source_sizes[source] += count_words(text)
        doc_sizes[source][doc_id, text] += count_words(text)
    targets = expected_capped_targets(source_sizes)
    reported_docs = Counter((row.doc_id, row["size"]) for row in report_rows)
    assert reported_docs == Counter(
        (doc_id, count_words(text)) for doc_id, text, _ in input_rows
    )
    for row in report_rows:
        assert (row.source_size, row.target) == (
            source_sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.taken == row.copies * row["size"] and 0 <= row.copies <= 3
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        sampled_sizes[row.source] += row.taken
    assert all(
        abs(sampled_sizes[name] - targets[name])
        <= max(doc_sizes[name].values()) / 2 + 1e-6
        for name in source_sizes
    )


def test_source_mix_meets_targets_on_sample_data(spark, sample_dir):
    rows = (
        load_documents(spark, sample_dir).select("doc_id", "text", "source").collect()
    )
    assert_matches_mixture_targets(jobs.source_mix(spark, sample_dir).collect(), rows)


def test_caps_cascade_and_result_is_independent_of_row_order(spark, as_if_large):
    doc_counts = {"B": 2, "a": 600, "b": 30, "z": 140, "é": 100, "😀": 1, None: 90}
    sources = [name for name, count in doc_counts.items() for _ in range(count)]
    rows = [
        (doc_id, "word " * (1 + doc_id % 17), source)
        for doc_id, source in enumerate(sources)
    ] + [(-1, "", "wordless")]
    report_df = mix_report(make_documents(spark, rows), jobs.SOURCE_MIX_CONFIG)
    assert_matches_mixture_targets(report_df.collect(), rows)
    assert collect_sorted_rows(
        mix_report(
            make_documents(spark, rows[::-1]).repartition(3), jobs.SOURCE_MIX_CONFIG
        )
    ) == collect_sorted_rows(report_df)


def test_sample_size_is_fixed_and_inclusion_probability_follows_preference(spark):
    # Of 2,000 sampled documents, 200 are always included. The other 1,800 come from two groups of 3,000 with preferences 1 and 3.
    rows = [(doc_id, "word", "web") for doc_id in range(6300)] + [
        (-1, "word " * 1700, "unwanted")
    ]

    def get_preference(row, _):
        return (
            when(row.doc_id < 3000, 1)
            .when(row.doc_id < 6000, 3)
            .when(row.doc_id < 6200, 7)
        )

    config = MixConfig(named_weights({"web": 1}), share=0.25, preference=get_preference)
    sampled_ids = Counter(
        row.doc_id
        for row in mix_documents(make_documents(spark, rows), config).collect()
    )
    counts_by_preference = Counter(doc_id // 3000 for doc_id in sampled_ids)
    assert (
        len(sampled_ids) == sampled_ids.total() == 2000
        and 0 <= min(sampled_ids)
        and max(sampled_ids) < 6200
    )
    assert counts_by_preference == {
        0: pytest.approx(450, abs=50),
        1: pytest.approx(1350, abs=50),
        2: 200,
    }


def test_edge_case_mix_matches_report_and_preserves_columns(spark):
    documents_df = make_edge_case_documents(spark)
    config = replace(jobs.SOURCE_MIX_CONFIG, seed=5)
    report_rows = mix_report(documents_df, config).collect()
    mixed_df = mix_documents(documents_df, config)
    assert_matches_mixture_targets(report_rows, EDGE_CASE_ROWS)
    assert Counter(row[0] for row in collect_sorted_rows(mixed_df)) == Counter(
        row.doc_id for row in report_rows for _ in range(row.copies)
    )
    assert mixed_df.columns == documents_df.columns and set(
        collect_sorted_rows(mixed_df)
    ) <= set(collect_sorted_rows(documents_df))


def test_empty_input_returns_empty_report(spark):
    assert mix_report(make_documents(spark, []), jobs.SOURCE_MIX_CONFIG).collect() == []
