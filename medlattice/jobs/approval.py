"""Jobs that train and save a claim approval model and score newly opened claims."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from medlattice.model.storage import ModelNotFoundError
from medlattice.revenue.approval import ApprovalModel, fit_approval_model, is_approved
from medlattice.revenue.events import DECIDED, OPENED, first_event_value, is_event_kind
from medlattice.sources.schemas import CLAIM_EVENTS
from medlattice.sources.store import Store
from medlattice.sources.tables import read_claims, read_parquet

_WEIGHTS_TABLE = "category_weights"


def train_approval_model(
    spark: SparkSession, ledger_source: str, model_location: str
) -> None:
    """Fit the model on all adjudicated claims in the ledger and publish it, replacing any existing model."""
    claims = read_claims(spark, ledger_source).withColumn("approved", is_approved())
    model = fit_approval_model(claims.filter(F.col("approved").isNotNull()))
    with Store(spark, model_location).transaction() as store:
        store.replace(_WEIGHTS_TABLE, model.weights_table(spark))
        store.notes["model"] = {
            name: value for name, value in vars(model).items() if name != _WEIGHTS_TABLE
        }


def load_approval_model(spark: SparkSession, location: str) -> ApprovalModel:
    store = Store(spark, location)
    if _WEIGHTS_TABLE not in store:
        raise ModelNotFoundError(f"Model not found: {location}")
    return ApprovalModel(
        category_weights=dict(store.read(_WEIGHTS_TABLE).collect()),
        **store.notes["model"],
    )


def score_new_claims(
    spark: SparkSession, events_source: str, model_location: str, output: str
) -> Store:
    """Publish ``scores`` with each claim's approval probability, based on its first opening event.

    ``approved`` holds the payer's first decision and is null until one exists. The ledger is not read.
    """
    model = load_approval_model(spark, model_location)
    opening = F.struct(
        F.col("event_at").alias("opened_at"),
        "department",
        "payer_id",
        "payer_type",
        "billed_amount",
    )
    claims = (
        read_parquet(spark, events_source, CLAIM_EVENTS)
        .filter(is_event_kind(OPENED, DECIDED))
        .groupBy("claim_id")
        .agg(
            first_event_value(OPENED, opening).alias("opening"),
            first_event_value(DECIDED, is_approved()).alias("approved"),
        )
        .filter(F.col("opening").isNotNull())
        .select("claim_id", "opening.*", "approved")
    )
    store = Store(spark, output)
    store.replace(
        "scores",
        model.score(claims).select("claim_id", "opened_at", "probability", "approved"),
    )
    return store
