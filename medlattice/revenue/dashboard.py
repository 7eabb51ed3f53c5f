"""Tables for the revenue dashboard's KPI tiles, six pages and drill-down filters."""

from collections.abc import Callable, Mapping
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions import display
from medlattice.functions.arithmetic import (
    to_cents,
    money_percent,
    money_sum,
    zero_if_null,
    percent,
    ratio,
)
from medlattice.functions.dates import REPORTING_PERIOD, Period
from medlattice.operators.grouping import overlapping_totals
from medlattice.revenue import measures, terms
from medlattice.revenue.overview import revenue_kpis

PAGES = ("overview", "departments", "payers", "denials", "collections", "ar_aging")


def kpi_tiles(claims: DataFrame) -> DataFrame:
    """Return the position, caption, value and display text of the dashboard's ten KPI tiles."""
    tiles = [
        ("Total Encounters", "encounters", display.count_text),
        ("Total Billed", "billed", display.millions_text),
        ("Total Allowed", "allowed", display.millions_text),
        ("Total Paid", "paid", display.millions_text),
        ("Net Revenue", "net_revenue", display.millions_text),
        ("Avg Days in AR", "avg_days_in_ar", display.days_text),
        ("Collection Rate", "collection_rate", display.percent_text),
        ("Denial Rate", "denial_rate", display.percent_text),
        ("Underpayment", "underpayment", display.millions_text),
        ("Total Claims", "claims", display.count_text),
    ]
    rows = [
        F.struct(
            F.lit(tile_no).alias("tile_no"),
            F.lit(caption).alias("caption"),
            F.col(kpi).cast("double").alias("kpi_value"),
            formatter(kpi).alias("kpi_text"),
        )
        for tile_no, (caption, kpi, formatter) in enumerate(tiles, start=1)
    ]
    return revenue_kpis(claims).select(F.inline(F.array(*rows)))


def kpi_tiles_with_deltas(
    claims: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return the headline, denial and AR tiles over all claims, with optional ``delta`` values and display text.

    Deltas compare the period's last service quarter with the previous one, in days or percentage points, or as a
    percent change for the denial count. The two aging tiles show their share of total AR instead, negated for the
    oldest bucket.
    """
    days = F.col("days_in_ar")
    is_open = terms.is_open()
    last_quarter = F.trunc(F.lit(period.last_day), "quarter")
    per_quarter = claims.groupBy(
        F.trunc("service_date", "quarter").alias("quarter")
    ).agg(
        measures.claims(),
        measures.denied(),
        measures.billed(),
        measures.paid(),
        measures.denied_amount(),
        F.count_if(terms.is_won_on_appeal()).alias("won"),
        F.sum(days).alias("days"),
        F.count(days).alias("claims_with_days"),
        money_sum(terms.balance(), where=is_open).alias("receivable"),
        money_sum(
            terms.balance(), where=is_open & (days > terms.STALE_AFTER_DAYS)
        ).alias("stale"),
        money_sum(
            terms.balance(), where=is_open & (days <= terms.AGE_BUCKET_EDGES[0])
        ).alias("fresh"),
    )

    def sum_quarters(name: str, condition: Column) -> Column:
        sums = [
            zero_if_null(F.sum(F.when(condition, F.col(c)))).cast(dtype).alias(c)
            for c, dtype in per_quarter.dtypes[1:]
        ]
        return F.struct(*sums).alias(name)

    def build_tile(
        caption: str,
        value: Column,
        formatter: Callable,
        delta: Column | None = None,
        suffix: str = "",
    ) -> Column:
        delta = F.lit(delta).cast("double")
        delta_formatter = (
            formatter if formatter is display.days_text else display.whole_percent_text
        )
        return F.struct(
            F.lit(caption).alias("tile"),
            value.cast("double").alias("tile_value"),
            delta.alias("delta"),
            formatter(value).alias("value_text"),
            F.concat(
                display.format_change(delta, delta_formatter), F.lit(suffix)
            ).alias("delta_text"),
        )

    def build_qoq_tile(
        caption: str, metric: Callable[[Column], Column], formatter: Callable
    ) -> Column:
        return build_tile(
            caption, metric(overall), formatter, metric(latest) - metric(previous)
        )

    overall = F.col("ever")
    latest = F.col("latest")
    previous = F.col("before")
    denial_growth = percent(latest["denied"] - previous["denied"], previous["denied"])
    stale_share, fresh_share = (
        money_percent(overall[bucket], overall["receivable"])
        for bucket in ("stale", "fresh")
    )
    tiles = F.array(
        build_qoq_tile(
            "Avg Days in AR",
            lambda t: ratio(t["days"], t["claims_with_days"]),
            display.days_text,
        ),
        build_qoq_tile(
            "Collection Rate",
            lambda t: money_percent(t["paid"], t["billed"]),
            display.whole_percent_text,
        ),
        build_qoq_tile(
            "Denial Rate",
            lambda t: percent(t["denied"], t["claims"]),
            display.whole_percent_text,
        ),
        build_tile(
            "Total Denied Claims", overall["denied"], display.count_text, denial_growth
        ),
        build_tile("Total Denied $", overall["denied_amount"], display.millions_text),
        build_tile(
            "Avg Denial Amount",
            ratio(to_cents(overall["denied_amount"]), overall["denied"] * 100),
            display.dollars_text,
        ),
        build_qoq_tile(
            "Successfully Appealed",
            lambda t: percent(t["won"], t["denied"]),
            display.whole_percent_text,
        ),
        build_tile("Total AR", overall["receivable"], display.millions_text),
        build_tile(
            "120+ Days",
            overall["stale"],
            display.millions_text,
            0 - stale_share,
            " Critical",
        ),
        build_tile(
            "0-30 Days",
            overall["fresh"],
            display.millions_text,
            fresh_share,
            " Healthy",
        ),
    )
    return per_quarter.agg(
        sum_quarters("ever", F.lit(True)),
        sum_quarters("latest", F.col("quarter") == last_quarter),
        sum_quarters("before", F.col("quarter") == F.add_months(last_quarter, -3)),
    ).select(F.inline(tiles))


def dashboard_pages(claims: DataFrame) -> DataFrame:
    """Compute a common set of metrics for each dashboard ``page`` and ``item``.

    The denials page covers denied claims, the aging page covers open claims, and the other pages cover all claims.
    """

    def build_group_key(page: str, item: Column) -> Column:
        return F.struct(F.lit(page).alias("page"), item.alias("item"))

    def build_group_keys(cell: Column) -> Column:
        return F.array_compact(
            F.array(
                build_group_key("overview", F.lit("All")),
                build_group_key("departments", cell["department"]),
                build_group_key("payers", cell["payer_type"]),
                F.when(
                    cell["is_denied"], build_group_key("denials", cell["denial_reason"])
                ),
                build_group_key(
                    "collections", F.date_format(cell["service_month"], "yyyy-MM")
                ),
                F.when(
                    cell["is_open"], build_group_key("ar_aging", cell["age_bucket"])
                ),
            )
        )

    totals = overlapping_totals(
        claims,
        cell=F.struct(
            "department",
            "payer_type",
            terms.service_month(),
            terms.is_denied().alias("is_denied"),
            "denial_reason",
            terms.is_open().alias("is_open"),
            F.when(terms.is_open(), terms.age_bucket(unknown=None)).alias("age_bucket"),
        ),
        groups_of=build_group_keys,
        totals=[
            measures.claims(),
            measures.denied(),
            measures.billed(),
            measures.allowed(),
            measures.paid(),
            F.sum("days_in_ar").alias("days"),
            F.count("days_in_ar").alias("claims_with_days"),
        ],
        distinct_counts={"encounters": "encounter_id"},
    )
    rates = {
        **measures.rates_from_totals(),
        "avg_days_in_ar": ratio("days", "claims_with_days"),
    }
    return totals.withColumns(rates).select(
        "page", "item", "claims", "encounters", "billed", "allowed", "paid", *rates
    )


def dashboard_drilldown(claims: DataFrame) -> DataFrame:
    """Compute KPIs for every combination of the department, payer type and month filters.

    The ``by_`` columns indicate which filters are active. Distinct encounter counts are exact within each group.
    """
    flags = {
        "by_department": "department",
        "by_payer_type": "payer_type",
        "by_month": "service_month",
    }

    def build_group_keys(cell: Column) -> Column:
        return F.array(
            *[
                build_group_key(cell, dict(zip(flags, mask)))
                for mask in product((True, False), repeat=3)
            ]
        )

    def build_group_key(cell: Column, is_active: Mapping[str, bool]) -> Column:
        values = [
            F.when(F.lit(is_active[flag]), cell[name]).alias(name)
            for flag, name in flags.items()
        ]
        return F.struct(
            *[F.lit(is_active[flag]).alias(flag) for flag in flags], *values
        )

    totals = overlapping_totals(
        claims,
        cell=F.struct("department", "payer_type", terms.service_month()),
        groups_of=build_group_keys,
        totals=[
            measures.claims(),
            measures.denied(),
            measures.billed(),
            measures.paid(),
        ],
        distinct_counts={"encounters": "encounter_id"},
    )
    rates = measures.rates_from_totals()
    return totals.withColumns(rates).select(
        *flags, *flags.values(), "claims", "encounters", "billed", "paid", *rates
    )
