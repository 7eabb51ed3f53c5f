"""Jobs that apply the dropout model to participant records and submitted forms."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.functions.display import probability_text
from medlattice.model.definition import DropoutModel
from medlattice.model.explanations import (
    DRIVERS_TYPE,
    driver_names,
    explode_drivers,
    top_drivers,
)
from medlattice.model.scoring import score
from medlattice.model.storage import load_model
from medlattice.sources.forms import (
    ACCEPTED,
    accepted_deliveries,
    accepted_forms,
    validate_forms,
)
from medlattice.sources.inputs import INPUT_NAMES
from medlattice.sources.keyed_table import KeyedTable
from medlattice.sources.schemas import PARTICIPANT_FORMS
from medlattice.sources.scratch import materialize
from medlattice.sources.store import Store
from medlattice.sources.tables import read_parquet, read_participants

SCORE_COLUMNS = ("probability", "prediction", "predicted_class", "risk_bucket")


def score_participants(
    spark: SparkSession,
    source: str,
    model_location: str,
    output: str,
    file_format: str = "parquet",
    explain: bool = True,
    **read_options,
) -> Store:
    """Score every participant and publish ``scores``, plus the ranked ``drivers`` if ``explain`` is true.

    The model is loaded first, so nothing is written if loading fails. ``scores`` also stores each participant's top
    drivers as an array, which is exploded into ``drivers`` to avoid recomputing SHAP values. If ``explain`` is
    false, the explanation columns are null and any ``drivers`` table from a previous run is dropped.
    ``read_options`` is passed to ``read_participants``.
    """
    model = load_model(spark, model_location)
    scored = score(
        read_participants(spark, source, file_format, **read_options), model, explain
    )
    drivers = top_drivers(model) if explain else F.lit(None).cast(DRIVERS_TYPE)
    results = scored.select(
        "participant_id", "trial_id", *SCORE_COLUMNS, drivers.alias("drivers")
    )
    summary_cols = {
        "top_drivers": driver_names(F.col("drivers")),
        "top_shap_value": F.get("drivers", 0)["shap_value"],
    }
    with Store(spark, output).transaction() as store:
        store.replace("scores", results.withColumns(summary_cols))
        if explain:
            store.replace(
                "drivers",
                explode_drivers(
                    store.read("scores"), F.col("drivers"), ["participant_id"]
                ),
            )
        else:
            store.withdraw("drivers")
    return store


def ingest_forms(spark: SparkSession, source: str, output: str) -> Store:
    """Publish deduplicated forms: typed rows to ``accepted``, rejects with payload and reason to ``quarantine``."""
    is_accepted = F.col("verdict") == ACCEPTED
    validated = validate_forms(read_parquet(spark, source, PARTICIPANT_FORMS))
    validated = validated.withColumn(
        "payload", F.when(~is_accepted, F.col("payload"))
    ).dropDuplicates(["form_id"])
    validated = materialize(validated, "forms")
    with Store(spark, output).transaction() as store:
        store.replace("accepted", validated.filter(is_accepted).drop("payload"))
        store.replace("quarantine", validated.filter(~is_accepted).drop(*INPUT_NAMES))
    return store


def score_forms(
    spark: SparkSession, source: str, model_location: str, output: str
) -> Store:
    """Publish ``results`` with each accepted form's model inputs, score and top drivers."""
    model = load_model(spark, model_location)
    forms = accepted_forms(read_parquet(spark, source, PARTICIPANT_FORMS))
    results = score(forms, model, explain=True).select(
        *forms.columns,
        *SCORE_COLUMNS,
        probability_text("probability").alias("probability_text"),
        top_drivers(model).alias("drivers"),
    )
    store = Store(spark, output)
    store.replace("results", results)
    return store


def risk_register(spark: SparkSession, location: str) -> KeyedTable:
    """Return the table of current risk per participant. Form entries take precedence over enrolment entries."""
    return KeyedTable(
        Store(spark, location),
        "register",
        "participant_id",
        version=("submitted_at", "form_id"),
    )


def update_risk_register(
    register: KeyedTable,
    model: DropoutModel,
    participants: DataFrame,
    form_batches: Iterable[DataFrame],
) -> None:
    """Initialize the register from ``participants`` if it does not exist, then upsert each batch of forms.

    Each entry reflects the participant's latest accepted form, regardless of batch order. ``initial_bucket``
    preserves the risk bucket at enrolment and is null for participants who appear only in forms.
    """
    if not register.exists():
        null_form_cols = {
            "form_id": F.lit(None).cast("bigint"),
            "submitted_at": F.lit(None).cast("timestamp_ntz"),
        }
        entries = _build_register_entries(
            participants.withColumns(null_form_cols), model
        )
        register.create(entries.withColumn("initial_bucket", F.col("risk_bucket")))
    for batch in form_batches:
        forms = accepted_deliveries(batch.filter(F.col("participant_id").isNotNull()))
        register.upsert(_build_register_entries(forms, model))


def _build_register_entries(df: DataFrame, model: DropoutModel) -> DataFrame:
    return score(df, model).select(
        "participant_id", "form_id", "submitted_at", "probability", "risk_bucket"
    )
