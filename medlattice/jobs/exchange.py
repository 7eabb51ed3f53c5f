"""File exports for downstream systems."""

import uuid
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.operators.grouping import union_all
from medlattice.sources.filesystem import Location
from medlattice.sources.formats import FILE_FORMATS, format_options
from medlattice.trials.preparation import nan_to_null


def export_files(
    df: DataFrame, output: str, file_formats: Sequence[str] = FILE_FORMATS
) -> DataFrame:
    """Export ``df`` to plain ``<output>/<format>`` directories and return the rows read back from them.

    The directories contain only this run's rows and are replaced only after every format is written. The previous
    export is archived under ``<output>/_earlier/<time>``; deleting it is left to a retention policy.

    CSV cannot distinguish an empty string from null, and JSON does not support NaN. Both are written as null in
    every format so that all formats contain the same rows. All other values are preserved exactly.
    """
    spark = df.sparkSession
    string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
    normalized = nan_to_null(df).withColumns(
        {name: F.nullif(name, F.lit("")) for name in string_cols}
    )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
    staging_dir = Location(spark, f"{output}/_draft-{run_id}").create_folder()
    try:
        for fmt in file_formats:
            normalized.write.options(**format_options(fmt)).save(
                f"{output}/_draft-{run_id}/{fmt}", fmt
            )
        for fmt in FILE_FORMATS:
            target_dir = Location(spark, f"{output}/{fmt}")
            if target_dir.exists():
                target_dir.move_to(Location(spark, f"{output}/_earlier/{run_id}/{fmt}"))
            if fmt in file_formats:
                Location(spark, f"{output}/_draft-{run_id}/{fmt}").move_to(target_dir)
    finally:
        staging_dir.delete()

    def read_export(fmt: str) -> DataFrame:
        exported = spark.read.load(
            f"{output}/{fmt}", fmt, normalized.schema, **format_options(fmt)
        )
        return exported.select(F.lit(fmt).alias("file_format"), "*")

    return union_all(map(read_export, file_formats))
