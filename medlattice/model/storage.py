"""Save and load dropout models."""

from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from medlattice.model.definition import DropoutModel
from medlattice.model.ensemble import TreeEnsemble
from medlattice.sources.filesystem import Location
from medlattice.sources.schemas import MODEL_NODES
from medlattice.sources.store import Store
from medlattice.sources.tables import read_parquet, table_path
from medlattice.trials.preparation import Preparation

NODES_TABLE = "model_nodes"


class ModelError(Exception):
    """Base class for errors raised when a model is unavailable for scoring."""


class ModelNotFoundError(ModelError):
    """Raised when the model location does not exist."""


class ModelLoadError(ModelError):
    """Raised when the location exists but does not contain a valid model."""


def save_model(
    spark: SparkSession,
    model: DropoutModel,
    location: str,
    reports: Mapping[str, DataFrame] | None = None,
) -> None:
    """Save the trees, preparation rules and cutoff in one transaction, replacing any existing model.

    ``reports`` holds related tables, such as evaluation results. The previous model's reports are removed.
    """
    tables = {NODES_TABLE: model.trees.to_table(spark), **(reports or {})}
    with Store(spark, location).transaction() as store:
        for name in store.notes.get("model_tables", []):
            store.withdraw(name)
        for name, df in tables.items():
            store.replace(name, df)
        store.notes["model_tables"] = list(tables)
        store.notes["model"] = {
            "preparation": asdict(model.preparation),
            "cutoff": model.cutoff,
            "leaf_scale": model.leaf_scale,
            "training": dict(model.training),
        }


def is_saved(spark: SparkSession, location: str) -> bool:
    """Return whether a ``save_model`` call has completed at ``location``."""
    return NODES_TABLE in Store(spark, location)


def load_model(spark: SparkSession, location: str) -> DropoutModel:
    """Load a saved model, or a standalone Parquet node table with the default preparation and cutoff."""
    if not Location(spark, location).exists():
        raise ModelNotFoundError(f"Model not found: {location}")
    try:
        if not Location(spark, f"{location}/{NODES_TABLE}").is_folder():
            return DropoutModel(
                TreeEnsemble.from_table(read_parquet(spark, location, MODEL_NODES))
            )
        store = Store(spark, location)
        trees = TreeEnsemble.from_table(store.read(NODES_TABLE))
        settings = store.notes["model"]
        return DropoutModel(
            trees, **{**settings, "preparation": Preparation(**settings["preparation"])}
        )
    except Exception as error:
        raise ModelLoadError(
            f"Failed to load the model at {location}: {error}"
        ) from error


def load_deployed_model(spark: SparkSession, data_dir: str) -> DropoutModel:
    """Load the model from the node table in ``data_dir``."""
    return load_model(spark, table_path(data_dir, NODES_TABLE))
