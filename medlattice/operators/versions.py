"""Deduplication, latest-record selection and versioned upserts by key."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame in which rows with the same key are identical.

    In batch queries, Spark drops duplicates both before and after the shuffle. In streaming queries it only does
    so afterwards, which would send all duplicates of a hot key to one task, so each Arrow batch is deduplicated first.
    """

    @F.arrow_udf(BooleanType())
    def is_first_in_batch(keys: pa.Array) -> pa.Array:
        codes = keys.dictionary_encode(null_encoding="encode").indices.to_numpy()
        is_first = np.zeros(len(keys), dtype=bool)
        is_first[np.unique(codes, return_index=True)[1]] = True
        return pa.array(is_first)

    if df.isStreaming:
        df = df.filter(is_first_in_batch.asNondeterministic()(key))
    return df.dropDuplicates([key])


def latest_per_key(
    df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by ``version_columns``.

    Using an aggregate shuffles at most one row per key per task, however often a key is repeated.
    """
    value_columns = [name for name in df.columns if name != key]
    latest_df = df.groupBy(key).agg(
        F.max_by(F.struct(*value_columns), F.struct(*version_columns)).alias("_latest")
    )
    return latest_df.select(key, "_latest.*").select(*df.columns)


def upsert_by_version(
    target_df: DataFrame, source_df: DataFrame, key: str, version_columns: Sequence[str]
) -> DataFrame:
    """Upsert the latest source row for each key, unless the target row is newer.

    A null version is older than any other. Columns missing from ``source_df`` keep their target values and are
    null for new keys. The full target is only joined to the changed keys, which Spark broadcasts when they are
    few, so unchanged rows are not shuffled.
    """
    changed_keys_df = source_df.select(key).distinct()
    value_columns = [name for name in source_df.columns if name != key]
    change = F.col("_change")
    should_apply = F.struct(
        *[change[name].alias(name) for name in version_columns]
    ) >= F.struct(*version_columns)
    merged_df = (
        latest_per_key(source_df, key, version_columns)
        .select(key, F.struct(*value_columns).alias("_change"))
        .join(target_df.join(changed_keys_df, key, "left_semi"), key, "left")
        .withColumn("_applies", should_apply)
        .withColumns(
            {
                name: F.when(F.col("_applies"), change[name]).otherwise(F.col(name))
                for name in value_columns
            }
        )
    )
    return merged_df.select(*target_df.columns).unionByName(
        target_df.join(changed_keys_df, key, "left_anti")
    )
