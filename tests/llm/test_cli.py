import pytest

from scrubline.llm import cli
from tests.llm.corpus import make_documents
from tests.support import collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_help_includes_job_descriptions(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert "near_duplicates Put documents that share 85% of" in " ".join(
        capsys.readouterr().out.split()
    )


def test_job_writes_result_and_does_not_overwrite_by_default(
    spark, data_dir, output_dir, capsys
):
    make_documents(spark, [(1, ""), (2, None)]).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    argv = ["packed_sequences", "--data", data_dir, "--result", output_dir]
    cli.main(argv)
    with pytest.raises(SystemExit):
        cli.main(argv)
    assert "already exists" in capsys.readouterr().err
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("doc_id", "length", "sequence_id")
    ) == [(1, 1, 0), (2, 1, 0)]


def test_missing_table_exits_with_error_message(data_dir, output_dir, capsys):
    with pytest.raises(SystemExit):
        cli.main(["source_mix", "--data", data_dir, "--result", output_dir])
    assert "documents.parquet" in capsys.readouterr().err
