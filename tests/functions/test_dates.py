from datetime import date

import pytest

from scrubline.functions import dates
from tests.support import evaluate_expression


def test_to_date_parses_only_valid_zero_padded_dates(spark):
    valid = {
        "2024-02-29": date(2024, 2, 29),
        " 0001-01-01 ": date.min,
        "1582-10-10": date(1582, 10, 10),
    }
    invalid = [
        "2023-02-29",
        "2024-13-01",
        "2024-3-1",
        "0000-01-01",
        "2024-03-01\n",
        "2024-03-01T10",
        "2024",
        "",
        None,
    ]
    assert evaluate_expression(spark, dates.to_date("value"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_to_date_parses_custom_formats_and_validates_time(spark):
    parsed = dates.to_date("value", ["dd/MM/yyyy", "yyyyMMdd", "yyyy-MM-dd HH:mm:ss"])
    values = [
        "05/03/2024",
        "20240305",
        "2024-03-05 23:59:59",
        "2024-03-05 24:00:00",
        "31/04/2024",
    ]
    assert (
        evaluate_expression(spark, parsed, values)
        == [date(2024, 3, 5)] * 3 + [None] * 2
    )


def test_to_date_rejects_format_without_day(spark):
    with pytest.raises(ValueError, match="yyyy, MM and dd"):
        dates.to_date("value", ["yyyy-MM"])


def test_period_labels(spark):
    days = [date(2024, 9, 8), date(987, 12, 31)]
    assert evaluate_expression(
        spark, dates.month_label("value"), [*days, None], "date"
    ) == ["2024-09", "0987-12", "undated"]
    assert evaluate_expression(spark, dates.quarter_label("value"), days, "date") == [
        "2024-Q3",
        "0987-Q4",
    ]


def test_outside_month_handles_month_boundaries(spark):
    days = [
        date(2024, 11, 30),
        date(2024, 12, 1),
        date(2024, 12, 31),
        date(2025, 1, 1),
        None,
    ]
    is_outside = dates.outside_month("value", date(2024, 12, 15))
    assert evaluate_expression(spark, is_outside, days, "date") == [
        True,
        False,
        False,
        True,
        None,
    ]
