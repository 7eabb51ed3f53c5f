"""Batch and streaming readers for the input tables, always using the declared schema."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from medlattice.sources import schemas
from medlattice.sources.deliveries import read_delivery
from medlattice.sources.filesystem import Location
from medlattice.sources.inputs import INPUTS


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path under ``data_dir``: a single Parquet file or a directory of Parquet files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_parquet(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(path)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table), schemas.TABLES[table])


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the table as a stream that processes each Parquet file once."""
    reader = spark.readStream.schema(schemas.to_ddl(schemas.TABLES[table]))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, table)
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(path)
    # The file stream source requires a directory or a glob, so a single file is passed as a glob matching only it.
    return reader.parquet(
        path if location.is_folder() else table_path(data_dir, f"{{{table}}}")
    )


def read_participants(
    spark: SparkSession, source: str, file_format: str = "parquet", **layout
) -> DataFrame:
    """Read participant records from CSV, JSON or Parquet files. ``layout`` is forwarded to ``read_delivery``.

    An input column missing from a file gets its form default. Nulls are preserved because the model learns from them.
    """
    defaults = {field.name: field.default for field in INPUTS}
    return read_delivery(
        spark, source, file_format, schemas.PARTICIPANTS, defaults, **layout
    )


def read_claims(
    spark: SparkSession, source: str, file_format: str = "parquet", **layout
) -> DataFrame:
    """Read the claim ledger from CSV, JSON or Parquet files. A column missing from a file is null for its rows."""
    return read_delivery(spark, source, file_format, schemas.CLAIMS, {}, **layout)


def fill_defaults(df: DataFrame) -> DataFrame:
    """Add each missing input column with its form default."""
    existing_columns = {name.lower() for name in df.columns}
    missing_fields = [field for field in INPUTS if field.name not in existing_columns]
    return df.select(
        "*", *[field.default_value().alias(field.name) for field in missing_fields]
    )


def split_by_arrival_time(
    df: DataFrame, num_batches: int = 3, arrival_col: str = "received_at"
) -> Iterator[DataFrame]:
    """Split a backlog into batches covering equal arrival-time intervals, yielded in chronological order."""
    min_ts, max_ts = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    if min_ts is None:
        return
    remaining_df = df
    for batch_no in range(1, num_batches):
        batch_end = F.lit(
            (min_ts + (max_ts - min_ts) * batch_no / num_batches).isoformat()
        ).cast("timestamp_ntz")
        yield remaining_df.filter(F.col(arrival_col) < batch_end)
        remaining_df = df.filter(F.col(arrival_col) >= batch_end)
    yield remaining_df
