"""The declared schema of every input table, as column names and Spark SQL types."""

from collections.abc import Mapping

from medlattice.sources.inputs import INPUTS

PARTICIPANTS = {
    "participant_id": "bigint",
    "trial_id": "bigint",
    "enrolled_on": "date",
    "retention_arm": "string",
    **{field.name: field.data_type for field in INPUTS},
    "coordinator_note": "string",
}

PARTICIPANT_FORMS = {
    "form_id": "bigint",
    "participant_id": "bigint",
    "submitted_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    "payload": "string",
}

TRIAL_OUTCOMES = {"participant_id": "bigint", "recorded_on": "date", "dropout": "int"}

INTERVENTIONS = {
    "contact_id": "bigint",
    "participant_id": "bigint",
    "contacted_at": "timestamp_ntz",
    "contact_kind": "string",
}

TRIALS = {"trial_id": "bigint", "trial_code": "string", "trial_phase": "string"}

MODEL_NODES = {
    "node_id": "bigint",
    "tree_no": "int",
    "is_leaf": "boolean",
    "feature": "string",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "missing_left": "boolean",
    "leaf_value": "double",
    "cover": "double",
}

# Claim attributes from the billing system. The ledger and every change event include all of these columns.
CLAIM_STATE = {
    "claim_id": "bigint",
    "encounter_id": "bigint",
    "patient_id": "bigint",
    "department": "string",
    "service_line": "string",
    "payer_id": "bigint",
    "payer_type": "string",
    "service_date": "date",
    "decided_date": "date",
    "days_in_ar": "int",
    "status": "string",
    "denial_reason": "string",
    "appeal_outcome": "string",
    "billed_amount": "decimal(18,2)",
    "allowed_amount": "decimal(18,2)",
    "paid_amount": "decimal(18,2)",
}

CLAIMS = {**CLAIM_STATE, "biller_note": "string"}

CLAIM_EVENTS = {
    "event_id": "bigint",
    "event_kind": "string",
    "event_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
    **CLAIM_STATE,
}

CLAIM_EXPORTS = {
    "line_id": "bigint",
    "file_name": "string",
    "line_no": "int",
    "line_text": "string",
}

ENCOUNTERS = {
    "encounter_id": "bigint",
    "patient_id": "bigint",
    "department": "string",
    "encounter_date": "date",
}

PAYERS = {
    "payer_id": "bigint",
    "payer_name": "string",
    "payer_type": "string",
    "renegotiated_on": "date",
}

AUTHORIZATIONS = {
    "authorization_id": "bigint",
    "patient_id": "bigint",
    "payer_id": "bigint",
    "service_line": "string",
    "valid_from": "date",
    "valid_to": "date",
}

COVERAGE = {
    "coverage_id": "bigint",
    "patient_id": "bigint",
    "payer_id": "bigint",
    "covered_from": "date",
    "covered_to": "date",
}

TABLES = {
    "participants": PARTICIPANTS,
    "participant_forms": PARTICIPANT_FORMS,
    "trial_outcomes": TRIAL_OUTCOMES,
    "interventions": INTERVENTIONS,
    "trials": TRIALS,
    "model_nodes": MODEL_NODES,
    "claims": CLAIMS,
    "claim_events": CLAIM_EVENTS,
    "claim_exports": CLAIM_EXPORTS,
    "encounters": ENCOUNTERS,
    "payers": PAYERS,
    "authorizations": AUTHORIZATIONS,
    "coverage": COVERAGE,
}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())
