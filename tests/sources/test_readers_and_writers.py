import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from scrubline.session import run_in_parallel
from scrubline.sources import readers, scratch
from scrubline.sources.csv import read_csv
from scrubline.sources.importing import import_table
from scrubline.sources.schemas import POSTING_TEXT_COLUMNS, SCHEMAS
from scrubline.sources.writers import create_catalog_table, export_csv, write_table
from tests.support import (
    assert_same_rows,
    create_dataframe,
    collect_sorted_rows,
    stopped_before,
)


def test_load_reports_missing_table_and_all_schema_mismatches(spark, data_dir):
    with pytest.raises(FileNotFoundError, match="skill_terms"):
        readers.load(spark, data_dir, "skill_terms")
    spark.sql("SELECT 1L AS TERM_ID, 2 AS term, 'x' AS extra").write.parquet(
        f"{data_dir}/skill_terms.parquet"
    )
    with pytest.raises(
        readers.SchemaError,
        match="column term is int, not string; column skill is absent$",
    ):
        readers.load(spark, data_dir, "skill_terms")


def test_catalog_table_is_created_once_and_read_with_declared_schema(spark):
    spark.sql("CREATE DATABASE silver")
    terms_df = create_dataframe(
        spark,
        [("r", 1, "R", "extra")],
        "term string, term_id long, skill string, note string",
    )
    create_catalog_table(terms_df, "silver.terms")
    assert collect_sorted_rows(
        readers.read_table(spark, "silver.terms", SCHEMAS["skill_terms"], "catalog")
    ) == [(1, "r", "R")]
    with pytest.raises(Exception, match="ALREADY_EXISTS"):
        create_catalog_table(terms_df, "silver.terms")


def test_repartitions_only_scans_with_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    df = spark.range(0, 100, 1, parallelism)
    assert readers.repartition_small_scan(df, "id") is df
    assert readers.repartition_small_scan(
        df.coalesce(1), "id"
    ).rdd.getNumPartitions() == (parallelism if parallelism > 2 else 1)


def test_overwrite_requires_replace_flag_and_retains_previous_version(
    spark, output_dir
):
    table_path = f"{output_dir}/numbers"
    write_table(spark.range(3), table_path)
    with pytest.raises(FileExistsError):
        write_table(spark.range(5), table_path)
    assert write_table(spark.range(5), table_path, replace=True).count() == 5
    (superseded_path,) = Path(output_dir, "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_path)).count() == 3


def test_failed_write_preserves_previous_table(spark, output_dir):
    write_table(spark.range(3), output_dir)
    failing_df = spark.range(100).select(
        when(col("id") < 99, col("id")).otherwise(raise_error(lit("lost")))
    )
    with pytest.raises(Exception, match="lost"):
        write_table(failing_df.toDF("id"), output_dir, replace=True)
    assert spark.read.parquet(output_dir).count() == 3


def test_csv_round_trip_preserves_arbitrary_text(spark, output_dir):
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\n",
        "\r",
        "\r\n",
        "\\",
        " ",
        "\t",
        "#",
        "é🙂",
        "\ufeff",
        "\x00",
        "null",
        "a",
    ]
    texts = [
        None,
        "",
        "x" * 200_000,
        *["".join(rng.choices(tokens, k=rng.randint(1, 4))) for _ in range(600)],
    ]
    df = create_dataframe(
        spark,
        [(None, None), *zip(texts, reversed(texts), strict=True)],
        "one string, other string",
    )
    export_csv(df, output_dir)
    assert_same_rows(read_csv(spark, output_dir, df.schema), df)


# These malformed files are synthetic test data.
@pytest.mark.parametrize(
    "content", ["term_id,term,skill\n1,r\n", "term_id,skill,term\n1,r,R\n"]
)
def test_csv_read_fails_on_missing_field_or_header_mismatch(spark, tmp_path, content):
    (tmp_path / "terms.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        readers.read_table(
            spark, str(tmp_path / "terms.csv"), SCHEMAS["skill_terms"], "csv"
        ).collect()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_imports_spreadsheet_csv_with_declared_types(
    spark, tmp_path, data_dir, line_end
):
    lines = ["\ufeffSkill,Term ID,Term", 'R,1,"r, the ""language"""', ",2,", ""]
    (tmp_path / "terms.csv").write_bytes(line_end.join(lines).encode())
    import_table(
        readers.read_without_schema(spark, str(tmp_path / "terms.csv"), "csv"),
        data_dir,
        "skill_terms",
    )
    assert collect_sorted_rows(readers.load(spark, data_dir, "skill_terms")) == [
        (1, 'r, the "language"', "R"),
        (2, None, None),
    ]


def test_import_generates_posting_ids_and_scrape_timestamp(spark, data_dir):
    raw_df = spark.range(20).select(
        *[lit("-1").alias(name) for name in POSTING_TEXT_COLUMNS]
    )
    imported_df = import_table(raw_df, data_dir, "job_postings").dropna()
    assert imported_df.select("posting_id").distinct().count() == 20
    with pytest.raises(readers.SchemaError, match="column sector is absent"):
        import_table(raw_df.drop("sector"), data_dir, "job_postings", replace=True)


def test_materialize_writes_to_session_checkpoint_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        urlparse(file).path.startswith(urlparse(checkpoint_dir).path) for file in files
    )


def test_cleanup_removes_only_tables_materialized_inside_context(spark, output_dir):
    existing_df = scratch.materialize(spark.range(3))
    with scratch.discarding_steps():
        (intermediate_df,) = run_in_parallel(
            spark, lambda: scratch.materialize(existing_df)
        )
        result_df = write_table(intermediate_df, output_dir)
    assert not any(
        Path(urlparse(file).path).parent.exists()
        for file in intermediate_df.inputFiles()
    )
    assert existing_df.count() == result_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


def test_next_write_rolls_back_overwrite_interrupted_between_renames(spark, output_dir):
    table_path = f"{output_dir}/cleaned/orders"
    write_table(spark.range(2), table_path)
    with stopped_before("cleaned/orders"):
        write_table(spark.range(3), table_path, replace=True)
    with pytest.raises(FileExistsError):
        write_table(spark.range(4), table_path)
    assert spark.read.parquet(table_path).count() == 2

    with stopped_before("_superseded"):
        write_table(spark.range(5), table_path, replace=True)
    assert spark.read.parquet(table_path).count() == 5
    assert write_table(spark.range(6), table_path, replace=True).count() == 6
