"""Parse raw CSV lines from external billing offices into typed claims.

Spark's CSV parser is lenient by design: it repairs stray quotes and reads ``1,250.00`` as a number. Billing
lines must match the format exactly or be rejected, so they are parsed with regular expressions instead.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from medlattice.functions.columns import prevent_filter_pushdown
from medlattice.sources.schemas import CLAIMS

SKIPPED = "skipped"
MALFORMED = "malformed"
NO_CLAIM_ID = "no_claim_id"
BAD_VALUE = "bad_value"
GOOD = "good"
REJECTION_REASONS = (MALFORMED, NO_CLAIM_ID, BAD_VALUE)

# A field is either fully quoted with inner quotes doubled, or contains no quotes or commas. Possessive quantifiers
# never backtrack, so a very long note matches in linear time without overflowing the stack.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_BARE = r'[^",]*+'
_ANY_FIELD = rf'(?:"{_INSIDE_QUOTES}"|{_BARE})'
_NEXT_FIELD = rf'\G("?)((?<="){_INSIDE_QUOTES}|{_BARE})\1,'

# Required format for each non-string data type.
_TYPE_PATTERNS = {
    "bigint": r"-?[0-9]+",
    "int": r"-?[0-9]+",
    "decimal(18,2)": r"-?[0-9]+(?:\.[0-9]{1,2})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def parse_claim_lines(lines_df: DataFrame) -> DataFrame:
    """Add the first matching ``verdict`` for each ``line_text``, and the parsed claim columns for valid lines.

    ``skipped``: a header or an empty line. ``malformed``: invalid quoting or the wrong number of fields.
    ``no_claim_id``: the first field is empty. ``bad_value``: a field is invalid for its type. Otherwise ``good``.
    An empty field, quoted or not, is null. Whitespace is not trimmed, and business rules are not checked.
    """
    line = F.col("line_text")
    raw = {name: F.get("_fields", position) for position, name in enumerate(CLAIMS)}
    is_well_formed = line.rlike(_line_pattern([_ANY_FIELD] * len(CLAIMS)))
    matches_type_patterns = line.rlike(
        _line_pattern(map(_field_pattern, CLAIMS.values()))
    )
    # A value can match its pattern and still fail the cast, e.g. 30 February or a number that overflows its type.
    failed = [
        (raw[name] != "") & F.isnull(name)
        for name, data_type in CLAIMS.items()
        if data_type in _TYPE_PATTERNS
    ]
    verdict = (
        F.when((F.col("line_no") == 1) | (line == ""), SKIPPED)
        .when(F.isnotnull("claim_id") & ~F.greatest(*failed), GOOD)
        .when(~is_well_formed, MALFORMED)
        .when(line.rlike(r'\A(?:"")?,'), NO_CLAIM_ID)
        .otherwise(BAD_VALUE)
    )
    fields = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_NEXT_FIELD), 2)
    return (
        lines_df.withColumn("_fields", F.when(matches_type_patterns, fields))
        .withColumns(
            {
                name: _cast_field(raw[name], data_type)
                for name, data_type in CLAIMS.items()
            }
        )
        .select(
            *lines_df.columns,
            *CLAIMS,
            prevent_filter_pushdown(verdict).alias("verdict"),
        )
    )


def _field_pattern(data_type: str) -> str:
    pattern = _TYPE_PATTERNS.get(data_type)
    return rf'(?:{pattern}|"{pattern}"|""|)' if pattern else _ANY_FIELD


def _line_pattern(field_patterns: Iterable[str]) -> str:
    return rf"\A{','.join(field_patterns)}\z"


def _cast_field(text: Column, data_type: str) -> Column:
    value = (
        F.replace(text, F.lit('""'), F.lit('"'))
        if data_type == "string"
        else text.try_cast(data_type)
    )
    return F.when(text != "", value)
