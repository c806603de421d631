import pytest
from pyspark.sql.functions import lit

from scrubline.functions import numbers
from tests.support import evaluate_expression, create_dataframe


def test_to_number_parses_only_plain_decimals(spark):
    valid = {"2": 2, " 4 ": 4, "+2": 2, "-1.5": -1.5, ".5": 0.5, "5.": 5, "3.00": 3}
    invalid = [
        "",
        " ",
        ".",
        "-",
        "two",
        "1,5",
        "NaN",
        "Infinity",
        "12d",
        "1e2",
        "0x10",
        "1.2.3",
        "2\n",
        "\t2",
        "３",
        None,
    ]
    actual = evaluate_expression(spark, numbers.to_number("value"), [*valid, *invalid])
    assert actual == [*valid.values(), *[None] * len(invalid)]


def test_strict_parsing_raises_on_invalid_input_but_allows_null(spark):
    parsed = numbers.to_number("value", strict=True)
    assert evaluate_expression(spark, parsed, ["2", None]) == [2, None]
    with pytest.raises(Exception, match="not a number: two"):
        evaluate_expression(spark, parsed, ["two"])


@pytest.mark.parametrize("target", ["1", "1.5", "2.9", "5"])
def test_rounds_to_matches_six_significant_digit_formatting(spark, target):
    values = [float(target) + step * 3e-7 for step in range(-25, 26)]
    expected = [f"{value:.6g}" == target for value in values]
    assert (
        evaluate_expression(spark, numbers.rounds_to("value", target), values, "double")
        == expected
    )


def test_format_percent_rounds_half_away_from_zero_and_uses_plain_notation(spark):
    expected = {
        40.0: "40 %",
        0.05: "0.1 %",
        -2.25: "-2.3 %",
        1.15: "1.2 %",
        -0.04: "0 %",
        3e7: "30000000 %",
    }
    actual = evaluate_expression(
        spark, numbers.format_percent("value", lit(100)), [*expected, None], "double"
    )
    assert actual == [*expected.values(), " %"]
    assert evaluate_expression(
        spark, numbers.format_percent("value", lit(0)), [1.0], "double"
    ) == [" %"]


def test_money_sum_avoids_floating_point_error(spark):
    amounts_df = create_dataframe(
        spark, [(0.1,), (0.2,), (-0.3,), (None,)] * 50, "amount double"
    )
    assert amounts_df.agg(numbers.money_sum("amount")).first()[0] == 0


def test_revenue_sum_rounds_to_cents_and_defaults_to_zero(spark):
    amounts_df = create_dataframe(
        spark, [("a", 1.0), ("a", 0.005), ("b", None)], "label string, amount double"
    )
    assert dict(
        amounts_df.groupBy("label").agg(numbers.revenue_sum("amount")).collect()
    ) == {"a": 1.01, "b": 0}
