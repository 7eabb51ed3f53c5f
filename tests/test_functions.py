"""Tests for display formatting, date arithmetic and risk classification."""

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from medlattice.functions import display, risk
from medlattice.functions.arithmetic import money_percent
from medlattice.functions.dates import REPORTING_PERIOD, Period, add_business_days


def evaluate(spark, column_fn, values, data_type="double"):
    return list(
        spark.range(1)
        .select(*[column_fn(F.lit(value).cast(data_type)) for value in values])
        .first()
    )


def test_percent_text_matches_python_rounding(spark):
    df = spark.range(-2000, 20_001).select((F.col("id") / 200).alias("value"))
    rows = df.select("value", display.percent_text("value")).collect()
    assert [text for _, text in rows] == [f"{value:.1f}%" for value, _ in rows]


@pytest.mark.parametrize(
    ("to_text", "data_type", "cases"),
    [
        (
            display.percent_text,
            "double",
            {48.25: "48.2%", 0.35: "0.3%", 1234.5: "1234.5%"},
        ),
        (
            display.millions_text,
            "decimal(28,2)",
            {"350000": "$0.3M", "-1": "$-0.0M", "1234560000": "$1234.6M"},
        ),
        (
            display.days_text,
            "double",
            {32.9: "32 days", -0.5: "0 days", -1.5: "-1 days"},
        ),
        (display.count_text, "bigint", {8500: "8,500", 12: "12"}),
        (
            display.month_text,
            "date",
            {"2025-07-01": "Jul 2025", "2024-12-31": "Dec 2024"},
        ),
        (display.probability_text, "double", {0.085099: "0.085", 0.9996: "1.000"}),
    ],
)
def test_display_formatting(spark, to_text, data_type, cases):
    assert evaluate(spark, to_text, [*cases, None], data_type) == [
        *cases.values(),
        None,
    ]


def test_money_percent_returns_nearest_double(spark):
    amounts_df = spark.range(1, 3000).selectExpr(
        "cast(id * 0.01 AS decimal(28,2)) AS paid", "100.00 AS billed"
    )
    rows = amounts_df.select("paid", money_percent("paid", "billed")).collect()
    assert [rate for _, rate in rows] == [float(paid) for paid, _ in rows]
    assert (
        amounts_df.select(money_percent("paid", F.lit(Decimal(0)))).first()[0] is None
    )


@pytest.mark.parametrize("count", [1, 4, 5, 10, 23])
def test_business_days_skip_weekends(spark, count):
    days = [date(2024, 2, 20) + timedelta(days=offset) for offset in range(14)]
    expected = [np.busday_offset(day, count, roll="backward").item() for day in days]
    assert (
        evaluate(spark, lambda day: add_business_days(day, count), days, "date")
        == expected
    )


def test_period_last_months():
    assert REPORTING_PERIOD.last_months(6).first_day == date(2025, 7, 1)
    assert REPORTING_PERIOD.last_months(13).first_day == date(2024, 12, 1)
    assert REPORTING_PERIOD.last_months(99) == REPORTING_PERIOD
    with pytest.raises(ValueError, match="before it starts"):
        Period(date(2025, 1, 2), date(2025, 1, 1))


def test_risk_thresholds_are_inclusive_lower_bounds(spark):
    probabilities = [0.0, 0.1499, 0.15, 0.2999, 0.30, 1.0, None]
    assert evaluate(spark, risk.risk_bucket, probabilities) == ["Low"] * 2 + [
        "Moderate"
    ] * 2 + ["High"] * 2 + [None]
    assert evaluate(spark, risk.threshold_classify, probabilities) == [
        0,
        0,
        0,
        0,
        1,
        1,
        None,
    ]
    assert evaluate(spark, risk.class_label, [0, 1, None], "int") == [
        "Completer (0)",
        "Dropout (1)",
        None,
    ]


def test_nan_probability_returns_null_class_and_bucket(spark):
    assert (
        evaluate(spark, risk.threshold_classify, [np.nan])
        == evaluate(spark, risk.risk_bucket, [np.nan])
        == [None]
    )


def test_low_cutoff_preserves_low_risk_bucket(spark):
    assert evaluate(spark, lambda p: risk.risk_bucket(p, cutoff=0.05), [0.1, 0.15]) == [
        "Low",
        "High",
    ]


def test_format_change_keeps_sign_and_rounds_half_to_even(spark):
    formatted = evaluate(
        spark,
        lambda x: display.format_change(x, display.whole_percent_text),
        [2.5, -3.5, -0.2, 0, None],
    )
    assert formatted == ["+2%", "-4%", "-0%", "+0%", None]


def test_confusion_rates(spark):
    counts_df = spark.createDataFrame(
        [(84, 25, 8, 183), (0, 0, 0, 0)], "tp int, fp int, fn int, tn int"
    )
    rates, zero_count_rates = counts_df.select(*risk.confusion_rates()).collect()
    assert (
        rates.recall,
        rates.precision_rate,
        rates.accuracy,
        rates.f1,
    ) == pytest.approx((91.3, 77.1, 89, 83.6), abs=0.05)
    assert set(zero_count_rates) == {None}
