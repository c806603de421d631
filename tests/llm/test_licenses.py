import math
import re
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import col

from scrubline.llm.license_templates import LICENSE_TEXTS
from scrubline.llm.licenses import UNRECOGNISED, scan_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, make_edge_case_documents
from tests.support import get_executed_plan, create_dataframe, collect_sorted_rows

FILES_SCHEMA = "path string, text string"
MIT = "Released under the MIT License."
GPL = "This work is licensed under the GNU General Public Licence, version 3."


def as_comment(text):
    return textwrap.fill(text, 70, initial_indent="# ", subsequent_indent="# ")


def test_detects_every_template_in_wrapped_headers_without_python_udfs(spark):
    # The copyright holder is fictional.
    rows = [
        (
            f"{name}/{index}.py",
            f"# Copyright 2021 Velmor\n#\n{as_comment(text)}\n\nprint('no rights here')",
        )
        for name, texts in LICENSE_TEXTS.items()
        for index, text in enumerate([*texts, f"SPDX-License-Identifier: {name}"])
    ]
    scanned_df = scan_licenses(create_dataframe(spark, rows, FILES_SCHEMA))
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_executed_plan(scanned_df)
    )
    assert [
        row.path
        for row in scanned_df.collect()
        if row.license != row.path.split("/")[0]
    ] == []


def test_files_inherit_from_nearest_directory_with_license_file(spark, either_route):
    bsd_text = f"All rights reserved.\n\n{LICENSE_TEXTS['BSD-3-Clause'][1]}".replace(
        ". ", ".\n\n"
    )
    file_tree = {
        "COPYING": (GPL, "GPL-3.0", "COPYING"),
        "top.c": ("", "GPL-3.0", "COPYING"),
        "lib/LICENSE.md": (MIT, "MIT", "lib/LICENSE.md"),
        "/lib//deep/er/a.c": (None, "MIT", "lib/LICENSE.md"),
        "lib/deep/own.c": (
            f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.\nmore",
            "CC-BY-NC-4.0",
            "lib/deep/own.c",
        ),
        "lib/deep/license.py": (
            "She lost her driving licence under the new law.",
            "MIT",
            "lib/LICENSE.md",
        ),
        "library/b.c": ("", "GPL-3.0", "COPYING"),
        "lib/bsd/LICENSE": (bsd_text, "BSD-3-Clause", "lib/bsd/LICENSE"),
        "lib/bsd/LICENSE-OTHER": (
            "Ask us first.",
            UNRECOGNISED,
            "lib/bsd/LICENSE-OTHER",
        ),
        "lib/bsd/c.c": ("", "BSD-3-Clause", "lib/bsd/LICENSE"),
        "lib/vendor/LICENSE": (None, UNRECOGNISED, "lib/vendor/LICENSE"),
        "lib/vendor/d.c": ("", UNRECOGNISED, "lib/vendor/LICENSE"),
        None: ("", None, None),
    }
    files_df = create_dataframe(
        spark,
        [(path, text) for path, (text, *_) in file_tree.items()] * 2,
        FILES_SCHEMA,
    )
    actual = Counter(
        collect_sorted_rows(
            scan_licenses(files_df).select("path", "license", "stated_in", "inherited")
        )
    )
    assert actual == {
        (path, name, source_path, source_path != path): 2
        for path, (_, name, source_path) in file_tree.items()
    }


def test_cosine_similarity_uses_tf_idf_and_breaks_ties_by_name_descending(spark):
    templates = [
        ("A", "license alpha alpha"),
        ("B", "license beta"),
        ("C", "license gamma"),
        (None, "x"),
        ("D", None),
    ]
    files_df = create_dataframe(
        spark, [("a", "License ALPHA other"), ("b", "license beta gamma")], FILES_SCHEMA
    )
    scanned_df = scan_licenses(
        files_df,
        create_dataframe(spark, templates, "license string, text string"),
        min_cosine=0.5,
    )
    rare_idf = 1 + math.log(4 / 2)
    unseen_idf = 1 + math.log(4)
    repeated_tf_idf = (1 + math.log(2)) * rare_idf
    assert collect_sorted_rows(scanned_df.select("path", "license", "cosine")) == [
        (
            "a",
            "A",
            pytest.approx(
                (1 + rare_idf * repeated_tf_idf)
                / math.hypot(1, rare_idf, unseen_idf)
                / math.hypot(1, repeated_tf_idf),
                abs=1e-6,
            ),
        ),
        (
            "b",
            "C",
            pytest.approx(
                math.hypot(1, rare_idf) / math.hypot(1, rare_idf, rare_idf), abs=1e-6
            ),
        ),
    ]


def test_preserves_all_edge_case_rows(spark):
    scanned_df = scan_licenses(
        make_edge_case_documents(spark).withColumn("path", col("source"))
    )
    actual = collect_sorted_rows(
        scanned_df.select("license", "cosine", "inherited", "directory")
    )
    assert actual == [(None, None, False, "extra")] * len(EDGE_CASE_ROWS)


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_dataframe(spark, [], FILES_SCHEMA)).collect() == []
