import csv
import io
import random

from pyspark.sql.functions import transform

from scrubline.functions.csv_lines import (
    line_content,
    classify_line,
    split_fields,
    unquote,
)
from tests.support import evaluate_expression


def test_classify_line_applies_strict_csv_rules(spark):
    # The malformed lines are synthetic.
    expected = {
        "1,Tea\r": "ok",
        '"1","Pie, 6"" round"': "ok",
        ",": "ok",
        '\ufeff"ID",name': "header",
        "\ufeff \r": "blank",
        "1": "malformed",
        "1,Tea,3": "malformed",
        '1,Te"a': "malformed",
        '"1" ,Tea': "malformed",
    }
    status = classify_line(line_content("value"), ["id", "name"])
    assert evaluate_expression(spark, status, expected) == list(expected.values())


def test_fields_written_by_csv_module_round_trip(spark):
    rng = random.Random(1)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randrange(4))) for _ in range(3)]
        for _ in range(300)
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = transform(split_fields("value"), unquote)
    expected = [[field or None for field in record] for record in records]
    assert (
        evaluate_expression(spark, fields, buffer.getvalue().splitlines()) == expected
    )
