"""Claims data quality checks: validation rules, duplicate detection and encounter reconciliation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import money_sum, zero_if_null, percent
from medlattice.functions.columns import is_true, matching_condition_names
from medlattice.functions.dates import REPORTING_PERIOD, Period
from medlattice.operators.grouping import salted_left_join, with_group_aggregates
from medlattice.revenue import measures, terms

REQUIRED_COLUMNS = (
    "encounter_id",
    "department",
    "payer_id",
    "service_date",
    "status",
    "billed_amount",
)

_MAX_BROADCAST_PAYERS = 1_000_000


def ledger_rules(period: Period = REPORTING_PERIOD) -> dict[str, Column]:
    """Map each rule name to its violation condition. A condition that evaluates to null is not a violation."""
    billed = F.col("billed_amount")
    allowed = F.col("allowed_amount")
    paid = F.col("paid_amount")
    return {
        "missing_value": F.greatest(
            *[F.col(name).isNull() for name in REQUIRED_COLUMNS]
        ),
        "unknown_status": ~terms.has_status(*terms.STATUSES),
        **payer_rules(),
        "outside_period": ~period.contains("service_date"),
        "decided_before_service": F.col("decided_date") < F.col("service_date"),
        "negative_value": (F.least(billed, allowed, paid) < 0)
        | (F.col("days_in_ar") < 0),
        "amounts_out_of_order": (paid > allowed) | (allowed > billed),
        "denial_without_reason": terms.is_denied() & F.col("denial_reason").isNull(),
    }


def payer_rules() -> dict[str, Column]:
    """Return the rules that validate claims against the payer table. Requires the ``with_listed_payer`` columns."""
    return {
        "unlisted_payer": F.col("payer_id").isNotNull() & F.col("is_listed").isNull(),
        "payer_type_mismatch": F.col("payer_type") != F.col("listed_type"),
    }


def with_listed_payer(claims: DataFrame, payers: DataFrame) -> DataFrame:
    """Add ``is_listed`` and ``listed_type`` from the payer table; both are null for unmatched payers."""
    payer_lookup = payers.select(
        "payer_id",
        F.lit(True).alias("is_listed"),
        F.col("payer_type").alias("listed_type"),
    )
    if payer_lookup.count() <= _MAX_BROADCAST_PAYERS:
        return claims.join(F.broadcast(payer_lookup), "payer_id", "left")
    return salted_left_join(claims, payer_lookup, ["payer_id"], spread_by="claim_id")


def find_invalid_claims(
    claims: DataFrame, payers: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return claims that violate a ledger rule, with their billed amount and a sorted ``broken_rules`` array."""
    rules = ledger_rules(period)
    invalid = with_listed_payer(claims, payers).filter(F.greatest(*rules.values()))
    return invalid.select(
        "claim_id",
        "billed_amount",
        F.split(matching_condition_names(rules), ",").alias("broken_rules"),
    )


def summarize_rule_violations(invalid_claims: DataFrame, claim_count: int) -> DataFrame:
    """Return the violation count, billed amount and share of all claims per rule, including rules that pass."""
    rule_rows = []
    for name in ledger_rules():
        is_violated = F.array_contains("broken_rules", name)
        totals = [
            F.count_if(is_violated).alias("claims"),
            money_sum("billed_amount", where=is_violated).alias("billed"),
        ]
        rule_rows.append(F.struct(F.lit(name).alias("rule_name"), *totals))
    summary = invalid_claims.agg(F.array(*rule_rows).alias("lines")).select(
        F.inline("lines")
    )
    return summary.withColumn("claim_share", percent("claims", F.lit(claim_count)))


def duplicate_claims(claims: DataFrame) -> DataFrame:
    """Return duplicate claims by service key, each paired only with the original (lowest ``claim_id``)."""
    was_paid = is_true(F.col("paid_amount") > 0)
    denied_as_duplicate = is_true(
        terms.is_denied() & (F.col("denial_reason") == "Duplicate Claim")
    )
    candidates = claims.select(
        "claim_id",
        *terms.SERVICE_KEY,
        was_paid.alias("was_paid"),
        denied_as_duplicate.alias("denied_as_duplicate"),
    ).dropna(subset=terms.SERVICE_KEY)
    grouped = with_group_aggregates(
        candidates,
        keys=terms.SERVICE_KEY,
        facts=[
            F.min("claim_id").alias("original_claim_id"),
            F.min_by("was_paid", "claim_id").alias("original_was_paid"),
            F.count("*").alias("group_size"),
        ],
        spread_by="claim_id",
        having=F.col("group_size") > 1,
    )
    return grouped.filter(F.col("claim_id") != F.col("original_claim_id")).select(
        "claim_id",
        "original_claim_id",
        "group_size",
        "billed_amount",
        "denied_as_duplicate",
        (F.col("was_paid") & F.col("original_was_paid")).alias("paid_twice"),
    )


def encounter_reconciliation(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Find unbilled encounters, claims for unknown encounters, and patient mismatches between the two.

    Both sides are reduced to one row per encounter before the join. The min and max ``patient_id`` on an
    encounter's claims are enough to detect any mismatch with the registered patient.
    """
    unique_encounters = encounters.dropDuplicates(["encounter_id"]).withColumn(
        "is_registered", F.lit(True)
    )
    claim_totals = (
        claims.filter(F.col("encounter_id").isNotNull())
        .groupBy("encounter_id")
        .agg(
            measures.claims(),
            measures.billed(),
            F.min("patient_id").alias("lowest_patient"),
            F.max("patient_id").alias("highest_patient"),
        )
    )
    patient = F.col("patient_id")
    finding = (
        F.when(F.col("claims").isNull(), "unbilled")
        .when(F.col("is_registered").isNull(), "unknown_encounter")
        .when(
            (F.col("lowest_patient") != patient)
            | (F.col("highest_patient") != patient),
            "patient_mismatch",
        )
    )
    return (
        unique_encounters.join(claim_totals, "encounter_id", "full")
        .select(
            "encounter_id",
            finding.alias("finding"),
            "department",
            "encounter_date",
            zero_if_null("claims").alias("claims"),
            zero_if_null("billed").alias("billed"),
        )
        .filter(F.col("finding").isNotNull())
    )
