"""Read files from external systems, where the columns and their order may differ between files."""

import csv
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from medlattice.sources.filesystem import Location
from medlattice.sources.formats import format_options
from medlattice.sources.schemas import to_ddl

Defaults = Mapping[str, float | str]


def read_delivery(
    spark: SparkSession,
    source: str,
    file_format: str,
    schema: Mapping[str, str],
    defaults: Defaults,
    columns: Sequence[str] | None = None,
    multi_line: bool = True,
) -> DataFrame:
    """Read files into the declared schema, whose first column is required. Column names are case-insensitive.

    A column missing from a file or JSON record gets its default, or null if it has none, regardless of other files.
    Column discovery costs an extra scan of CSV and JSON files, unless ``columns`` gives the layout that all files
    share. Disable ``multi_line`` for CSV without embedded line breaks: only then can Spark split a file
    across tasks.
    """
    options = format_options(file_format)
    if file_format == "csv":
        # Files are read in groups, so set basePath to preserve partition columns from paths such as trial_id=7.
        options |= {"multiLine": multi_line} | (
            {"basePath": source} if Location(spark, source).is_folder() else {}
        )

    def new_reader() -> DataFrameReader:
        return spark.read.format(file_format).options(**options)

    if not columns and file_format == "csv":
        file_groups = _group_files_by_header(spark, source)
    else:
        file_groups = {
            tuple(
                columns or new_reader().option("mergeSchema", True).load(source).columns
            ): [source]
        }
    key_column = next(iter(schema))
    for names, paths in (file_groups or {(): [source]}).items():
        if key_column not in map(str.lower, names):
            raise ValueError(f"{paths[0]} has no {key_column} column")
    dfs = (
        _read_file_group(new_reader(), paths, names, schema, defaults)
        for names, paths in file_groups.items()
    )
    return reduce(DataFrame.unionByName, dfs)


def _group_files_by_header(
    spark: SparkSession, source: str
) -> dict[tuple[str, ...], list[str]]:
    """Group CSV paths by header. The driver collects one row per file, no more than Spark's own file listing."""
    lines_df = spark.read.text(source).filter(
        (F.col("_metadata.file_block_start") == 0) & (F.trim("value") != "")
    )
    numbered_df = lines_df.select(
        "_metadata.file_path", "value", F.monotonically_increasing_id().alias("line")
    )
    file_groups = defaultdict(list)
    for path, header in sorted(
        numbered_df.groupBy("file_path").agg(F.min_by("value", "line")).collect()
    ):
        names = next(csv.reader([header.removeprefix("\ufeff")]))
        file_groups[tuple(names)].append(
            re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", unquote(path))
        )
    return file_groups


def _read_file_group(
    reader: DataFrameReader,
    paths: list[str],
    names: Sequence[str],
    schema: Mapping[str, str],
    defaults: Defaults,
) -> DataFrame:
    def with_default(field: StructField) -> StructField:
        """Attach the default that Spark's readers use when a Parquet file or JSON record lacks the field."""
        if field.name.lower() in defaults:
            default_expr = f"CAST({defaults[field.name.lower()]!r} AS {field.dataType.simpleString()})"
            field.metadata = {
                "EXISTS_DEFAULT": default_expr,
                "CURRENT_DEFAULT": default_expr,
            }
        return field

    file_schema = StructType.fromDDL(
        to_ddl({f"`{name}`": schema.get(name.lower(), "string") for name in names})
    )
    df = reader.schema(StructType(list(map(with_default, file_schema)))).load(paths)
    exprs = {name: repr(value) for name, value in defaults.items()} | {
        name.lower(): name for name in df.columns
    }
    return df.selectExpr(
        *[
            f"CAST({exprs.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in schema.items()
        ]
    )
