from pathlib import Path

import pytest

from scrubline import cli
from scrubline.catalog import JOBS
from tests.support import collect_sorted_rows


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command: cli.main(command.split())


@pytest.fixture
def till_file(tmp_path):
    header = "Transaction ID,Item,Quantity,Price Per Unit,Total Spent,Payment Method,Location,Transaction Date"
    records = [
        "T1,Tea,2,1.5,UNKNOWN,Card,Bar,2024-03-01",
        "T2,Cake,3,3,9,Cash,Bar,2024-04-02",
    ]
    path = tmp_path / "till.csv"
    path.write_text("\r\n".join([header, *records, ""]))
    return path


def test_list_command_and_readme_include_all_jobs(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        JOBS
    )
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_imports_csv_and_publishes_totals(
    spark, run, till_file, data_dir, output_dir, capsys
):
    run(f"import {till_file} --format csv --table cafe_transactions --data {data_dir}")
    publish_command = f"run cafe_publish_orders --data {data_dir} --output {output_dir}"
    rules_path = till_file.with_name("rules.json")
    rules_path.write_text('{"menu": {"Tea": 2.25}, "fallback_date": "2030-01-01"}')
    run(
        f"{publish_command} --rules {rules_path} --result {output_dir}/totals --result-format csv"
    )
    totals_df = spark.read.csv(f"{output_dir}/totals", header=True)
    assert collect_sorted_rows(totals_df.select("month", "revenue")) == [
        ("2024-03", "4.5"),
        ("2024-04", "9.0"),
    ]
    with pytest.raises(SystemExit, match="1"):
        run(publish_command)
    assert "already exists" in capsys.readouterr().err


def test_inspects_unknown_table_and_cleans_with_edited_spec(
    spark, run, till_file, output_dir
):
    run(f"inspect {till_file} --format csv --name till --output {output_dir}")
    spec_path = Path(output_dir, "till/proposal/spec.json")
    spec_path.write_text(spec_path.read_text().replace('"till"', '"sales"'))
    run(f"clean {till_file} --format csv --spec {spec_path} --output {output_dir}")
    cleaned_df = spark.read.parquet(f"{output_dir}/sales/cleaned/accepted")
    assert collect_sorted_rows(cleaned_df.select("transaction_id", "total_spent")) == [
        ("T1", 3),
        ("T2", 9),
    ]


def test_passes_arguments_to_job(spark, run, odd_dir, output_dir):
    run(
        f"run postings_top_employers --data {odd_dir} --set places=1 --result {output_dir}"
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_dir).select("place").distinct()
    ) == [(1,)]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("postings_clean", "needs --output"),
        ("cafe_monthly_report --output x", "keeps no tables"),
        ("cafe_monthly_report --set places=1", "has no argument places"),
        ("cafe_monthly_report --rules x", "has no argument rules"),
        ("cafe_clean_orders --rules absent.json", "No such file"),
        ("cafe_monthly_report --every 1h", "isn't a stream"),
    ],
)
def test_invalid_arguments_exit_with_error_message(run, capsys, command, message):
    with pytest.raises(SystemExit, match="2"):
        run(f"run {command} --data x")
    assert message in capsys.readouterr().err
