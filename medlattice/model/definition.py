"""The dropout model definition and the features its trees can split on."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from medlattice.functions.arithmetic import sigmoid
from medlattice.functions.risk import DROPOUT_CUTOFF
from medlattice.model.ensemble import TreeEnsemble
from medlattice.sources.inputs import CATEGORY_INPUTS, NUMERIC_INPUTS
from medlattice.trials.preparation import (
    MISSING_SUFFIX,
    STANDARD_PREPARATION,
    Preparation,
)


def get_source_input(feature: str) -> str:
    """Return the name of the input a feature is derived from.

    A feature is a numeric input, ``<numeric input>_missing`` or ``<category input>_<value>``.
    """
    if feature.removesuffix(MISSING_SUFFIX) in NUMERIC_INPUTS:
        return feature.removesuffix(MISSING_SUFFIX)
    for name in CATEGORY_INPUTS:
        if feature.startswith(f"{name}_"):
            return name
    raise ValueError(f"The feature {feature!r} is not made from any participant input")


def feature_value(feature: str) -> Column:
    """Compute a feature from prepared inputs as a double. Numeric inputs can be null; indicators never are."""
    name = get_source_input(feature)
    if name in CATEGORY_INPUTS:
        return F.col(name).eqNullSafe(feature.removeprefix(f"{name}_")).cast("double")
    return (F.col(name) if feature == name else F.isnull(name)).cast("double")


@dataclass(frozen=True)
class DropoutModel:
    """A tree ensemble with the preprocessing and settings needed for scoring.

    ``leaf_scale`` is the scale of the summed leaf values: log-odds for boosted trees, probability for a random
    forest. ``training`` holds the training metadata, including the names of all candidate features.
    """

    trees: TreeEnsemble
    preparation: Preparation = STANDARD_PREPARATION
    cutoff: float = DROPOUT_CUTOFF
    leaf_scale: Literal["log_odds", "probability"] = "log_odds"
    training: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.leaf_scale not in ("log_odds", "probability"):
            raise ValueError(f"Unknown leaf scale {self.leaf_scale!r}")
        for feature in self.features:
            get_source_input(feature)

    @property
    def features(self) -> list[str]:
        """The features that the trees split on, in code-point order."""
        return self.trees.features

    def probability(self, margin: Column) -> Column:
        return (
            sigmoid(margin)
            if self.leaf_scale == "log_odds"
            else F.least(margin, F.lit(1.0))
        )
