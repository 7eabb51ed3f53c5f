"""KPI time series, gap-filled so that months without claims still have a row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from medlattice.functions import display
from medlattice.functions.arithmetic import zero_if_null, percent
from medlattice.functions.dates import REPORTING_PERIOD, Period
from medlattice.operators.grouping import report_total, spine, totals_with_distinct
from medlattice.revenue import measures, terms

# Payers take up to this many days to process a month's claims.
MATURITY_DAYS = 90
RECENT_MONTHS = 6
TREND_METRICS = ("collection_rate", "denial_rate", "amount_collected", "avg_days_in_ar")


def monthly_trends(
    claims: DataFrame, period: Period = REPORTING_PERIOD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute volume, collections, underpayment, denials and days in AR per service month, overall or per group.

    Each group with a claim in the period gets a row for every month.
    """
    totals = [
        measures.claims(),
        measures.paid().alias("amount_collected"),
        measures.underpayment(),
    ]
    rates = [
        measures.collection_rate(),
        measures.denial_rate(),
        measures.avg_days_in_ar(),
    ]
    return _aggregate_monthly(claims, period, totals, rates, by)


def recent_months_report(
    claims: DataFrame, period: Period = REPORTING_PERIOD, months: int = RECENT_MONTHS
) -> DataFrame:
    """Return formatted KPIs for the period's last months, oldest first. Only those months' claims are read."""
    report = monthly_trends(claims, period.last_months(months)).select(
        "service_month",
        F.col("service_month").alias("month_label"),
        "collection_rate",
        "amount_collected",
        "denial_rate",
        F.col("avg_days_in_ar").alias("days_in_ar"),
    )
    formatters = {
        "month_label": display.month_text,
        "collection_rate": display.percent_text,
        "amount_collected": display.millions_text,
        "denial_rate": display.percent_text,
        "days_in_ar": display.days_text,
    }
    return display.format_report(report, formatters).orderBy("service_month")


def trend_summary(
    claims: DataFrame,
    period: Period = REPORTING_PERIOD,
    maturity_days: int = MATURITY_DAYS,
) -> DataFrame:
    """Compute each metric's change from its first month to its last, and to the last fully processed month."""
    month = F.col("service_month")
    value = F.col("value")
    mature_month = F.when(_days_since_month_end(period) >= maturity_days, month)
    collected = F.when(F.col("claims") > 0, F.col("amount_collected"))
    series = monthly_trends(claims, period).withColumn("amount_collected", collected)
    unpivoted = _unpivot_metrics(series, "service_month", TREND_METRICS, "value")
    return (
        unpivoted.withColumn("service_month", F.when(value.isNotNull(), month))
        .groupBy("metric")
        .agg(
            F.min(month).alias("start_month"),
            F.max(month).alias("end_month"),
            F.min_by(value, month).alias("start_value"),
            F.max_by(value, month).alias("end_value"),
            (F.max_by(value, month) - F.min_by(value, month)).alias("total_change"),
            F.max_by(value, mature_month).alias("mature_value"),
            (F.max_by(value, mature_month) - F.min_by(value, month)).alias(
                "mature_change"
            ),
        )
    )


def immature_months(
    claims: DataFrame,
    period: Period = REPORTING_PERIOD,
    maturity_days: int = MATURITY_DAYS,
) -> DataFrame:
    """Flag months too recent to evaluate, with each month's share of claims decided within 30, 60 and 90 days."""
    totals = [
        measures.claims(),
        F.count_if(terms.has_status(terms.PENDING)).alias("pending"),
    ]
    rates = [
        percent(F.count_if(_days_to_decision().between(0, days)), F.count("*")).alias(
            f"decided_within_{days}"
        )
        for days in (30, 60, 90)
    ]
    series = _aggregate_monthly(claims, period, totals, rates)
    return series.select(
        "service_month",
        _days_since_month_end(period).alias("days_since_end"),
        (_days_since_month_end(period) < maturity_days).alias("is_immature"),
        *series.columns[1:],
    )


def period_deltas(
    claims: DataFrame, period: Period = REPORTING_PERIOD, unit: str = "quarter"
) -> DataFrame:
    """Compute headline KPIs per quarter or month, with absolute and relative period-over-period changes."""
    date_col = f"{unit}_start"
    totals = [
        measures.claims(),
        measures.denied(),
        measures.billed(),
        measures.allowed(),
        measures.paid(),
        measures.underpayment(),
    ]
    rates = [
        measures.avg_days_in_ar(),
        measures.collection_rate(),
        measures.denial_rate(),
        measures.appeal_success_rate(),
    ]
    period_claims = claims.filter(period.contains("service_date")).withColumn(
        date_col, F.trunc("service_date", unit)
    )
    aggregated = totals_with_distinct(
        period_claims, [date_col], measures.encounters(), [*totals, *rates]
    )
    series = _fill_missing_periods(
        aggregated, period.starts(unit), zero_filled=1 + len(totals)
    )
    previous = F.lag("metric_value").over(
        Window.partitionBy("metric").orderBy(date_col)
    )
    change = F.col("metric_value") - previous
    return _unpivot_metrics(
        series, date_col, series.columns[1:], "metric_value"
    ).select(
        "*",
        change.alias("absolute_change"),
        percent(change, F.abs(previous)).alias("relative_change"),
    )


def department_trends(
    claims: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute monthly rates per department, with the overall denial rate and month-over-month denial rate change."""
    # Group claims outside the period under a null month so that their departments still appear.
    month = F.when(period.contains("service_date"), terms.service_month()).alias(
        "service_month"
    )
    totals = [measures.claims(), measures.denied(), measures.billed(), measures.paid()]
    monthly = claims.groupBy("department", month).agg(*totals)
    series = _fill_missing_months(monthly, ["department"], period).withColumns(
        measures.rates_from_totals()
    )
    overall_rate = percent(
        report_total("denied", "service_month"), report_total("claims", "service_month")
    )
    previous_rate = F.lag("denial_rate").over(
        Window.partitionBy("department").orderBy("service_month")
    )
    return series.select(
        "department",
        "service_month",
        zero_if_null("claims").alias("claims"),
        "denial_rate",
        "collection_rate",
        overall_rate.alias("overall_denial_rate"),
        (F.col("denial_rate") - previous_rate).alias("denial_change"),
    )


def resolution_time_trend(
    claims: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the mean, exact median and exact p90 of days to decision, per decision month and payer type.

    Percentiles are computed from a histogram of whole days, whose size scales with the period's length
    rather than the number of claims.
    """
    keys = ["decision_month", "payer_type"]
    histogram = (
        claims.filter(
            terms.has_status(terms.PAID, terms.DENIED) & period.contains("service_date")
        )
        .withColumns(
            {
                "decision_month": F.trunc("decided_date", "month"),
                "days": _days_to_decision(),
            }
        )
        .filter(F.col("days") >= 0)
        .groupBy(*keys, "days")
        .agg(F.count("*").alias("frequency"))
    )
    percentiles = F.percentile("days", [0.5, 0.9], F.col("frequency"))
    return histogram.groupBy(*keys).agg(
        F.sum("frequency").alias("claims"),
        (F.sum(F.col("days") * F.col("frequency")) / F.sum("frequency")).alias(
            "mean_days"
        ),
        percentiles[0].alias("median_days"),
        percentiles[1].alias("p90_days"),
    )


def _aggregate_monthly(
    claims: DataFrame,
    period: Period,
    totals: Sequence[Column],
    rates: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate claims by group and service month. In an empty month, ``totals`` are 0 and ``rates`` are null."""
    monthly = (
        claims.filter(period.contains("service_date"))
        .groupBy(*by, terms.service_month())
        .agg(*totals, *rates)
    )
    if not by:
        return _fill_missing_periods(
            monthly, period.starts("month"), zero_filled=len(totals)
        )
    return _fill_missing_months(monthly, by, period).fillna(
        0, monthly.columns[len(by) + 1 :][: len(totals)]
    )


def _fill_missing_months(
    monthly: DataFrame, by: Sequence[str], period: Period
) -> DataFrame:
    """Return one row per group and month of the period, with null metrics for months missing from ``monthly``."""
    metrics = F.struct(*monthly.columns[len(by) + 1 :])
    month_entry = F.when(
        F.col("service_month").isNotNull(), F.struct("service_month", metrics)
    )
    return (
        monthly.groupBy(*by)
        .agg(F.map_from_entries(F.collect_list(month_entry)).alias("by_month"))
        .withColumn("service_month", F.explode(period.starts("month")))
        .withColumn("figures", F.try_element_at("by_month", "service_month"))
        .select(*by, "service_month", "figures.*")
    )


def _fill_missing_periods(
    df: DataFrame, start_dates: Column, zero_filled: int
) -> DataFrame:
    """Left join a date spine to ``df`` on its first column. The first ``zero_filled`` metrics default to 0."""
    date_col, *metrics = df.columns
    return (
        spine(df.sparkSession, start_dates, date_col)
        .join(df, date_col, "left")
        .fillna(0, metrics[:zero_filled])
    )


def _unpivot_metrics(
    series: DataFrame, date_col: str, metrics: Sequence[str], value_col: str
) -> DataFrame:
    as_doubles = series.select(
        date_col, *[F.col(name).cast("double") for name in metrics]
    )
    return as_doubles.unpivot(date_col, list(metrics), "metric", value_col)


def _days_to_decision() -> Column:
    return F.datediff("decided_date", "service_date")


def _days_since_month_end(period: Period) -> Column:
    return F.datediff(F.lit(period.last_day), F.last_day("service_month"))
