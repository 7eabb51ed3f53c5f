"""Tests that compare the generic operators with simple single-task reference implementations."""

import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from medlattice.operators.bounded import (
    TooManyRowsError,
    collect_bounded,
    isin_null_safe,
)
from medlattice.operators.grouping import (
    salted_left_join,
    subtotals,
    with_group_aggregates,
)
from medlattice.operators.ordering import number_rows, running_totals, with_lag
from medlattice.operators.sampling import exact_sample, stable_sample, sampling_hash
from medlattice.operators.selection import exact_medians
from medlattice.operators.versions import deduplicate_by_key
from tests.support import assert_same_rows, collect_by_key

ROW_COUNT = 3000


@pytest.fixture
def skewed(spark, many_partitions):
    """Return a skewed DataFrame with half its rows in group 0, a sixth in the null group and many tied amounts."""
    return spark.range(ROW_COUNT).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 > 0 THEN id % 401 END AS grp",
        "nullif(pmod(hash(id), 5), 4) AS amount",
    )


def get_max_partition_rows(df):
    """Return the row count of the largest output partition."""
    return max(
        Counter(
            row.task for row in df.withColumn("task", F.spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_running_totals_matches_window_sum(skewed, group_by):
    order_by = [F.desc_nulls_last("amount"), "id"]
    window = Window.partitionBy(*group_by)
    amount = F.coalesce("amount", F.lit(0))
    expected_df = skewed.select(
        "*", F.sum(amount).over(window.orderBy(*order_by)), F.sum(amount).over(window)
    )
    actual_df = running_totals(skewed, {"amount": F.col("amount")}, order_by, group_by)
    assert actual_df.columns == [
        "id",
        "grp",
        "amount",
        "running_amount",
        "total_amount",
    ]
    assert_same_rows(actual_df.collect(), expected_df.collect())


def test_with_lag_matches_window_lag(skewed):
    window = Window.partitionBy("grp").orderBy("id")
    expected_df = skewed.select(
        "*", F.lag("id").over(window), F.lag("amount").over(window)
    )
    assert_same_rows(
        with_lag(skewed, ["id", "amount"], ["id"], ["grp"]).collect(),
        expected_df.collect(),
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_number_rows_matches_window_row_number(skewed, group_by):
    order_by = [F.desc("amount"), "id"]
    window = Window.partitionBy(*group_by)
    expected_df = skewed.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert_same_rows(
        number_rows(skewed, "number", order_by, group_by).collect(),
        expected_df.collect(),
    )
    assert (
        number_rows(skewed.filter("id < 0"), "number", order_by, group_by).collect()
        == []
    )


@pytest.mark.parametrize("group_by", [[], ["grp"]])
def test_number_rows_distributes_single_group_across_partitions(skewed, group_by):
    single_group_df = skewed.withColumn("grp", F.col("id") * 0)
    assert (
        get_max_partition_rows(
            number_rows(single_group_df, "number", ["amount", "id"], group_by)
        )
        <= 0.6 * ROW_COUNT
    )


def test_number_rows_is_deterministic_after_shuffle_output_loss(spark, skewed):
    numbered_df = number_rows(skewed, "number", ["amount", "id"], ["grp"])
    original_rows = numbered_df.collect()
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(numbered_df.collect(), original_rows)


def test_streaming_dedup_drops_most_duplicates_before_shuffle(spark, tmp_path):
    keys = [None, *range(2**62, 2**62 + 100)]
    rows = [(key,) for key in keys + [2**62] * ROW_COUNT]
    spark.createDataFrame(rows, "key bigint").coalesce(2).write.parquet(
        str(tmp_path / "in")
    )
    deduplicated_df = deduplicate_by_key(
        spark.readStream.schema("key bigint").parquet(str(tmp_path / "in")), "key"
    )
    writer = deduplicated_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    query = writer.start(str(tmp_path / "out"))
    query.awaitTermination()
    assert set(collect_by_key(spark.read.parquet(str(tmp_path / "out")), "key")) == set(
        keys
    )
    assert (
        query.lastProgress.stateOperators[0].customMetrics["numDroppedDuplicateRows"]
        <= 1
    )


def test_group_aggregates_match_window_aggregates(skewed):
    aggregates = [F.min("id").alias("first"), F.count("*").alias("size")]
    actual_df = with_group_aggregates(
        skewed, ["grp"], aggregates, spread_by="id", having=F.col("size") > 2
    )
    window = Window.partitionBy("grp")
    is_eligible = F.col("grp").isNotNull() & (F.count("*").over(window) > 2)
    expected_df = skewed.select(
        "*",
        *[F.when(is_eligible, agg.over(window)) for agg in (F.min("id"), F.count("*"))],
    )
    assert_same_rows(
        actual_df.select(*skewed.columns, "first", "size").collect(),
        expected_df.collect(),
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(spark, skewed):
    lookup_df = spark.range(0, 401, 2).selectExpr("id AS grp", "id * 10 AS value")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined_df = salted_left_join(skewed, lookup_df, ["grp"], spread_by="id")
        assert_same_rows(
            joined_df.collect(), skewed.join(lookup_df, "grp", "left").collect()
        )
        assert get_max_partition_rows(joined_df) <= 0.25 * ROW_COUNT
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_subtotals_distinguish_null_key_from_grand_total(spark):
    detail_df = spark.createDataFrame(
        [("a", 1), (None, 2)], "key string, amount bigint"
    )
    grains = {"key": ["key"], "total": []}
    assert_same_rows(
        subtotals(detail_df, grains).collect(),
        [("key", "a", 1), ("key", None, 2), ("total", None, 3)],
    )
    assert_same_rows(
        subtotals(detail_df.filter("amount < 0"), grains).collect(),
        [("total", None, 0)],
    )


@pytest.mark.parametrize("count", [4000, 4001])
def test_medians_are_exact(spark, count):
    rng = random.Random(count)
    columns = {
        "continuous": [rng.lognormvariate(0, 3) for _ in range(count)],
        "hot_middle": [
            rng.choice([0.5, rng.random(), rng.random()]) for _ in range(count)
        ],
        "two_halves": [float(n % 2) for n in range(count)],
        "tie_then_spread": [0.0 if n % 2 else 1 + rng.random() for n in range(count)],
        "crowded": [1 + rng.random() ** 9 / 1000 for _ in range(count)],
        "all_magnitudes": [
            rng.choice([-1, 0, 1, 1, 1]) * 10 ** rng.uniform(-320, 300)
            for _ in range(count)
        ],
        "negative": [-rng.random() for _ in range(count)],
        "sparse": [None] * (count - 4) + [1.0, 2.0, 3.0, 4.0],
        "empty": [None] * count,
    }
    df = spark.createDataFrame(
        zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )
    non_null_values = {
        name: [value for value in values if value is not None]
        for name, values in columns.items()
    }
    expected = {
        name: statistics.median(values) if values else None
        for name, values in non_null_values.items()
    }
    assert exact_medians(df, list(columns)) == expected


@pytest.mark.parametrize("sizes", [{0: 1, 1: 19_999, None: 7_777}, {0: 20_000, 1: 0}])
def test_exact_sample_selects_lowest_hashes_per_stratum(spark, sizes):
    df = spark.range(60_000).selectExpr("id", "nullif(id % 3, 2) AS stratum")
    hash_rank = F.row_number().over(
        Window.partitionBy("stratum").orderBy(sampling_hash("id"))
    )
    flagged_df = df.select(
        "stratum",
        hash_rank.alias("place"),
        exact_sample(df, "id", "stratum", sizes).alias("chosen"),
    )
    assert all(
        row.chosen == (row.place <= sizes.get(row.stratum, 0))
        for row in flagged_df.collect()
    )


def test_exact_sample_rejects_size_larger_than_stratum(spark):
    with pytest.raises(ValueError, match="too few values"):
        exact_sample(
            spark.range(5).withColumn("stratum", F.lit(0)), "id", "stratum", {0: 6}
        )


def test_stable_sample_depends_on_key_and_seed(spark):
    df = spark.range(10_000)
    sampled_df = df.filter(stable_sample("id", 0.2))
    assert sampled_df.count() == pytest.approx(2000, abs=200)
    assert sampled_df.filter(stable_sample("id", 0.2, seed=1)).count() == pytest.approx(
        400, abs=100
    )
    assert [
        df.filter(stable_sample("id", fraction)).count() for fraction in (0, 1)
    ] == [0, 10_000]


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(TooManyRowsError, match="more than 2 numbers"):
        collect_bounded(spark.range(3), 2, "numbers")


def test_isin_null_safe_matches_null_in_list(spark):
    df = spark.range(3).selectExpr("id", "nullif(id, 0) AS value")
    assert set(
        collect_by_key(df.filter(isin_null_safe(F.col("value"), [None, 2])), "id")
    ) == {0, 2}
    assert df.filter(isin_null_safe(F.col("value"), [])).isEmpty()
