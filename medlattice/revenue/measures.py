"""Aggregate expressions over claims for use in ``agg``, each aliased to its function name."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import money_percent, money_sum, percent
from medlattice.revenue import terms


def claims() -> Column:
    return F.count("*").alias("claims")


def encounters() -> Column:
    """Count distinct patient encounters. One encounter often has several claims."""
    return F.count_distinct("encounter_id").alias("encounters")


def denied() -> Column:
    return F.count_if(terms.is_denied()).alias("denied")


def billed() -> Column:
    return money_sum("billed_amount").alias("billed")


def allowed() -> Column:
    return money_sum("allowed_amount").alias("allowed")


def paid() -> Column:
    return money_sum("paid_amount").alias("paid")


def balance() -> Column:
    return money_sum(terms.balance()).alias("balance")


def denied_amount() -> Column:
    """Sum the amount that payers would have allowed on denied claims."""
    return money_sum("allowed_amount", where=terms.is_denied()).alias("denied_amount")


def underpayment() -> Column:
    """Sum allowed minus paid over underpaid claims. Overpayments on other claims do not offset the total."""
    return money_sum(terms.shortfall(), where=terms.is_underpaid()).alias(
        "underpayment"
    )


def collection_rate() -> Column:
    return money_percent(paid(), billed()).alias("collection_rate")


def denial_rate() -> Column:
    return percent(denied(), claims()).alias("denial_rate")


def appeal_success_rate() -> Column:
    """Return successful appeals as a percentage of all denials, including those never appealed."""
    return percent(F.count_if(terms.is_won_on_appeal()), denied()).alias(
        "appeal_success_rate"
    )


def avg_days_in_ar() -> Column:
    return F.avg("days_in_ar").alias("avg_days_in_ar")


def rates_from_totals() -> dict[str, Column]:
    """Derive collection and denial rates from pre-aggregated ``claims``, ``denied``, ``billed`` and ``paid``."""
    return {
        "collection_rate": money_percent("paid", "billed"),
        "denial_rate": percent("denied", "claims"),
    }
