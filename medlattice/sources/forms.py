"""Parse the raw JSON payloads of participant forms into typed, validated records."""

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import (
    prevent_filter_pushdown,
    matching_condition_names,
)
from medlattice.operators.versions import deduplicate_by_key
from medlattice.sources import long_json
from medlattice.sources.inputs import INPUT_NAMES, INPUTS, InputField

ACCEPTED = "accepted"
INVALID = "invalid"
MALFORMED = "malformed"

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(long_json)

# Spark's parser rejects numbers over 1,000 digits. Exceeding its key length or nesting limits takes more characters.
_MAX_SAFE_PAYLOAD_LENGTH = 1_000
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "_error",
}


def validate_forms(forms_df: DataFrame) -> DataFrame:
    """Add ``verdict``, ``violations``, ``defaults_used`` and the 15 inputs parsed from each row's ``payload``.

    A payload is malformed unless it is exactly one JSON object. It is invalid if an input has the wrong JSON
    type, is fractional in an integer field, or is outside its allowed values; ``violations`` lists those inputs.
    Unknown keys are ignored. In an accepted form, a missing input gets its default, while an explicit JSON null
    stays null. Rejected forms have null inputs. Bad payloads never raise. Supports batch and streaming DataFrames.
    """
    violations = matching_condition_names(
        {field.name: _is_invalid_field(field) for field in INPUTS}
    )
    null_inputs = F.array(
        *[F.when(F.isnull(f"_values.{name}"), name) for name in INPUT_NAMES]
    )
    is_object = F.isnotnull("violations")
    is_accepted = F.col("violations") == ""
    inputs = F.struct(*[_value_or_default(field).alias(field.name) for field in INPUTS])
    return (
        _parse_payloads(forms_df)
        .withColumn(
            "violations",
            prevent_filter_pushdown(F.when(F.col("_is_object"), violations)),
        )
        .withColumn(
            "_absent",
            F.filter(null_inputs, lambda name: ~F.array_contains("_keys", name)),
        )
        .select(
            *forms_df.columns,
            F.when(is_accepted, ACCEPTED)
            .when(is_object, INVALID)
            .otherwise(MALFORMED)
            .alias("verdict"),
            "violations",
            F.when(is_object, F.size("_absent")).alias("defaults_used"),
            F.when(is_accepted, inputs).alias("_inputs"),
        )
        .select("*", "_inputs.*")
        .drop("_inputs")
    )


def accepted_deliveries(forms_df: DataFrame) -> DataFrame:
    """Return the IDs, submission time and inputs of accepted forms, including duplicate deliveries."""
    accepted_df = validate_forms(forms_df).filter(F.col("verdict") == ACCEPTED)
    return accepted_df.select("form_id", "participant_id", "submitted_at", *INPUT_NAMES)


def accepted_forms(forms_df: DataFrame) -> DataFrame:
    """Return one row per accepted form. Deduplication runs after parsing to avoid shuffling the payloads."""
    return deduplicate_by_key(accepted_deliveries(forms_df), "form_id")


def _parse_payloads(forms_df: DataFrame) -> DataFrame:
    """Add the payload's ``_keys``, its typed ``_values`` and an ``_is_object`` flag.

    ``from_json`` reports type mismatches and syntax errors the same way, returning null for both. Only those payloads
    are reparsed into ``_untyped``, which fails only on syntax and distinguishes type mismatches from JSON nulls.
    """
    fields_ddl = ", ".join(
        f"{field.name} {'double' if field.is_numeric else 'string'}" for field in INPUTS
    )
    has_error = F.isnotnull("_values._error")
    starts_with_object = F.isnotnull("_keys") & (~has_error | F.isnotnull("_untyped"))
    return (
        forms_df.withColumn(
            "_json",
            prevent_filter_pushdown(_shrink_oversized_payload(F.col("payload"))),
        )
        .withColumn("_keys", F.json_object_keys("_json"))
        .withColumn(
            "_values",
            F.from_json("_json", f"{fields_ddl}, _error string", _STRICT_JSON_OPTIONS),
        )
        .withColumn("_untyped", F.when(has_error, F.try_parse_json("_json")))
        .withColumn(
            "_is_object", starts_with_object & _has_no_trailing_content(F.col("_json"))
        )
    )


def _shrink_oversized_payload(payload: Column) -> Column:
    """Replace the rare oversized payload with a shorter one that yields the same verdict and inputs."""
    keys, shorten = INPUT_NAMES, long_json.shorten

    @F.arrow_udf("string")
    def shorten_udf(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                text and shorten(text, keys)
                for text in payloads.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    is_oversized = F.octet_length(payload) > _MAX_SAFE_PAYLOAD_LENGTH
    return F.when(is_oversized, shorten_udf(F.when(is_oversized, payload))).otherwise(
        payload
    )


def _has_no_trailing_content(text: Column) -> Column:
    """Check that nothing follows the first JSON value, since Spark's parsers ignore trailing content.

    The text is wrapped in an array followed by its own digest, which is the second element only if nothing trails.
    """
    digest = F.md5(text)
    return (
        F.get_json_object(
            F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')), "$[1]"
        )
        == digest
    )


def _is_invalid_field(field: InputField) -> Column:
    value = F.col(f"_values.{field.name}")
    is_valid = (
        field.allows(value) & (value == F.rint(value))
        if field.data_type == "int"
        else field.allows(value)
    )
    has_wrong_type = F.try_variant_get(
        "_untyped", f"$.{field.name}", "string"
    ).isNotNull()
    return F.coalesce(~is_valid, has_wrong_type)


def _value_or_default(field: InputField) -> Column:
    value = F.col(f"_values.{field.name}").try_cast(field.data_type)
    return F.when(
        F.array_contains("_absent", field.name), field.default_value()
    ).otherwise(value)
