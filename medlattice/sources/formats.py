"""Supported file formats and the options needed to round-trip any string losslessly."""

_FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "escape": '"',
        "multiLine": "true",
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    # Write nulls explicitly, since a key missing from a record would be read back as its form default.
    "json": {"ignoreNullFields": "false", "mode": "FAILFAST"},
    "parquet": {},
}

FILE_FORMATS = tuple(_FORMAT_OPTIONS)


def format_options(file_format: str) -> dict[str, str]:
    """Return options for both the reader and the writer. A record that violates the schema fails the read."""
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"Unknown file format {file_format!r}; choose from {', '.join(FILE_FORMATS)}"
        )
    return dict(_FORMAT_OPTIONS[file_format])
