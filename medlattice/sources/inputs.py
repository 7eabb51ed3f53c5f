"""The 15 participant inputs of the dropout model, with the limits and defaults of the entry form."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class InputField:
    """A form field: either numeric with inclusive ``limits``, or categorical with allowed ``categories``."""

    name: str
    data_type: str
    default: float | str
    limits: tuple[float, float] | None = None
    categories: tuple[str, ...] = ()

    @property
    def is_numeric(self) -> bool:
        return self.limits is not None

    def allows(self, value: Column) -> Column:
        """Check that the value is within the limits or exactly matches a category. Returns null for null input."""
        return (
            value.between(*self.limits)
            if self.is_numeric
            else value.isin(*self.categories)
        )

    def default_value(self) -> Column:
        return F.lit(self.default).cast(self.data_type)


# The entry form's fields with their defaults and limits. Adherence is entered as a percentage.
INPUTS = (
    InputField("age", "int", 55, limits=(18, 90)),
    InputField("sex", "string", "Male", categories=("Male", "Female")),
    InputField(
        "race", "string", "White", categories=("White", "Black", "Asian", "Other")
    ),
    InputField("bmi", "double", 27, limits=(15, 45)),
    InputField("baseline_lab_score", "double", 110, limits=(0, 200)),
    InputField("disease_severity", "double", 5, limits=(1, 10)),
    InputField("prior_treatments", "int", 1, limits=(0, 20)),
    InputField("visit1_symptom_score", "double", 50, limits=(0, 100)),
    InputField("visit1_adherence_rate", "double", 80, limits=(0, 100)),
    InputField("visit1_ae_count", "int", 0, limits=(0, 20)),
    InputField("visit2_symptom_score", "double", 45, limits=(0, 100)),
    InputField("visit2_adherence_rate", "double", 75, limits=(0, 100)),
    InputField("visit2_ae_count", "int", 0, limits=(0, 20)),
    InputField("missed_appointments", "int", 0, limits=(0, 20)),
    InputField("communication_score", "double", 3, limits=(1, 5)),
)

INPUT_NAMES = tuple(field.name for field in INPUTS)
NUMERIC_INPUTS = tuple(field.name for field in INPUTS if field.is_numeric)
CATEGORY_INPUTS = tuple(field.name for field in INPUTS if not field.is_numeric)
VISIT1_INPUTS = tuple(name for name in INPUT_NAMES if name.startswith("visit1_"))
VISIT2_INPUTS = tuple(name for name in INPUT_NAMES if name.startswith("visit2_"))
PERCENT_INPUTS = tuple(name for name in INPUT_NAMES if name.endswith("_adherence_rate"))
