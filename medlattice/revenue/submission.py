"""Pre-submission validation of new claims to catch errors that cause preventable denials."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import matching_condition_names
from medlattice.operators.grouping import with_group_aggregates
from medlattice.operators.intervals import count_covering_periods
from medlattice.revenue import terms
from medlattice.revenue.events import OPENED, first_event_value, is_event_kind
from medlattice.revenue.integrity import payer_rules, with_listed_payer
from medlattice.sources.scratch import materialize

FILING_LIMIT_DAYS = 365
REQUIRED_CLAIM_FIELDS = (
    "encounter_id",
    "patient_id",
    "department",
    "service_line",
    "service_date",
    "billed_amount",
)

# The departments and payer types with the highest denial rates. Even their clean claims get a manual review.
CHECKLIST_DEPARTMENTS = ("ICU", "Surgery", "Emergency")
CHECKLIST_PAYER_TYPES = ("Self-Pay", "Medicaid")


def pre_submission_check(
    events: DataFrame,
    payers: DataFrame,
    authorizations: DataFrame,
    coverage: DataFrame,
    filing_limit: int = FILING_LIMIT_DAYS,
) -> DataFrame:
    """Return one row per opened claim with its validation issues by category and the resulting ``decision``.

    A claim with any issue is put on ``hold``. A clean one goes to ``review`` if its department or payer type is
    prone to denials, and is otherwise cleared for ``release``. Each claim is validated as of its first opened event
    and only against earlier events, so later events never change a decision.

    On the service date, the patient must be enrolled with the claim's payer and have that payer's authorization
    for the service line. A claim missing any of these fields is neither covered nor authorized.
    """
    opened_claims = materialize(
        _with_first_billing(_get_opened_claims(events)), "openings"
    )
    claims = with_listed_payer(
        _with_eligibility_counts(opened_claims, authorizations, coverage), payers
    )
    days_since_service = F.datediff("opened_at", "service_date")
    issues = {
        "paperwork_issues": {
            "missing_field": F.greatest(
                *[F.col(name).isNull() for name in REQUIRED_CLAIM_FIELDS]
            ),
            "unknown_department": ~F.col("department").isin(*terms.DEPARTMENTS),
            "unknown_service_line": ~F.col("service_line").isin(*terms.SERVICE_LINES),
            "nothing_billed": F.col("billed_amount") <= 0,
            "service_in_future": days_since_service < 0,
            "past_filing_limit": days_since_service > filing_limit,
            "already_billed": F.col("claim_id") != F.col("first_claim_id"),
        },
        "authorization_issues": {"not_authorized": F.col("authorizations") == 0},
        "eligibility_issues": {
            "missing_payer": F.col("payer_id").isNull() | F.col("payer_type").isNull(),
            **payer_rules(),
            "not_covered": F.col("enrolments") == 0,
        },
    }
    is_denial_prone = F.col("department").isin(*CHECKLIST_DEPARTMENTS) | F.col(
        "payer_type"
    ).isin(*CHECKLIST_PAYER_TYPES)
    decision = (
        F.when(F.concat(*issues) != "", "hold")
        .when(is_denial_prone, "review")
        .otherwise("release")
    )
    return claims.withColumns(
        {kind: matching_condition_names(checks) for kind, checks in issues.items()}
    ).select(
        "claim_id",
        "opened_at",
        "payer_id",
        "department",
        "billed_amount",
        *issues,
        decision.alias("decision")
    )


def _get_opened_claims(events: DataFrame) -> DataFrame:
    claim = F.struct(
        F.col("event_at").alias("opened_at"),
        "payer_id",
        "payer_type",
        *REQUIRED_CLAIM_FIELDS
    )
    first_opened = first_event_value(OPENED, claim).alias("claim")
    return (
        events.filter(is_event_kind(OPENED))
        .groupBy("claim_id")
        .agg(first_opened)
        .select("claim_id", "claim.*")
    )


def _with_first_billing(claims: DataFrame) -> DataFrame:
    aggs = [
        F.min_by("claim_id", F.struct("opened_at", "claim_id")).alias("first_claim_id"),
        F.count("*").alias("billings"),
    ]
    return with_group_aggregates(
        claims,
        terms.SERVICE_KEY,
        aggs,
        spread_by="claim_id",
        having=F.col("billings") > 1,
    )


def _with_eligibility_counts(
    opened_claims: DataFrame, authorizations: DataFrame, coverage: DataFrame
) -> DataFrame:
    """Add counts of the ``authorizations`` and ``enrolments`` active on each claim's service date."""
    sources = {
        "authorizations": (
            authorizations,
            "valid_from",
            "valid_to",
            ["patient_id", "payer_id", "service_line"],
        ),
        "enrolments": (
            coverage,
            "covered_from",
            "covered_to",
            ["patient_id", "payer_id"],
        ),
    }
    claims = opened_claims.withColumn("day", F.col("service_date"))
    for name, (table, start_col, end_col, join_keys) in sources.items():
        periods = table.withColumnsRenamed(
            {start_col: "first_day", end_col: "last_day"}
        )
        claims = count_covering_periods(
            claims, periods, join_keys, "claim_id"
        ).withColumnRenamed("periods", name)
    return claims
