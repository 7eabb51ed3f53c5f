"""Tests for the clinical preprocessing rules and the feature stages fitted on their output."""

import math

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from medlattice.operators.bounded import TooManyRowsError
from medlattice.trials import features
from medlattice.trials.preparation import (
    Preparation,
    clamp_age,
    mask_dependent_visit,
    missing_indicators,
)
from medlattice.trials.quality import validate_domain
from medlattice.trials.stages import feature_stages
from tests.support import create_table_df, collect_by_key, make_participant


def test_clamp_age_enforces_bounds_and_preserves_null_and_nan(spark):
    ages_df = spark.createDataFrame(
        enumerate([17.0, 18.0, 90.0, 91.0, None, math.nan]), "id int, age double"
    )
    *non_nan_rows, nan_row = [
        tuple(row[1:]) for row in sorted(clamp_age(ages_df).collect())
    ]
    assert non_nan_rows == [
        (18, True),
        (18, False),
        (90, False),
        (90, True),
        (None, False),
    ]
    assert math.isnan(nan_row[0]) and nan_row[1] is False


def test_preparation_columns_and_bounds_are_configurable(spark):
    df = spark.createDataFrame(
        [(10, None, 5.0, 50)], "years int, first double, second double, dose int"
    )
    custom_preparation = Preparation("years", 12, 65, ["first"], ["second"], ["dose"])
    assert tuple(custom_preparation.audit(df).first()) == (
        12,
        None,
        None,
        0.5,
        True,
        True,
    )
    assert Preparation().apply(df).collect() == df.collect()


@pytest.mark.parametrize(
    ("first_visit", "expected"),
    [
        (
            {
                "visit1_symptom_score": None,
                "visit1_adherence_rate": math.nan,
                "visit1_ae_count": None,
            },
            None,
        ),
        (
            {
                "visit1_symptom_score": None,
                "visit1_adherence_rate": None,
                "visit1_ae_count": 0.0,
            },
            45.0,
        ),
        ({"visit1_AE_count": None}, None),
        ({}, 45.0),
    ],
)
def test_masks_visit2_when_existing_visit1_columns_are_all_null_or_nan(
    spark, first_visit, expected
):
    values = first_visit | {"visit2_symptom_score": 45.0}
    df = spark.range(1).select(
        *[F.lit(value).cast("double").alias(name) for name, value in values.items()]
    )
    masked_row = mask_dependent_visit(df, visit1_columns=[], visit2_columns=[]).first()
    assert (masked_row.visit2_symptom_score, masked_row.visit2_cleared) == (
        expected,
        expected is None,
    )


def test_missing_indicators_skip_unlisted_and_absent_columns(spark):
    df = spark.createDataFrame(
        [(0.0, None, math.nan, None)], "zero double, gap int, nan double, unlisted int"
    )
    indicators = (
        missing_indicators(df, ["zero", "gap", "nan", "absent"])
        .drop(*df.columns)
        .first()
    )
    assert indicators.asDict() == {
        "zero_missing": 0,
        "gap_missing": 1,
        "nan_missing": 1,
    }


def test_constant_and_all_null_columns_use_unit_scale(spark):
    df = spark.range(1001, numPartitions=7).selectExpr(
        "0.1D AS flat", "cast(NULL AS double) AS empty"
    )
    assert features.fit_scaling_params(df, ["flat", "empty"]) == {
        "flat": (0.1, 1.0),
        "empty": (None, 1.0),
    }


def test_most_frequent_breaks_ties_lexicographically():
    assert features.most_frequent(
        {"sex": {"male": 2, "Male": 2, "F": 1}, "race": {}}
    ) == {"sex": "Male", "race": None}


def test_cardinality_limit_applies_to_encoding_but_not_imputation(spark):
    participants_df = spark.range(20_002).selectExpr(
        "id", "concat('typo ', id % 20000) AS race", "string(NULL) AS sex"
    )
    assert features.fit_imputation_values(participants_df, numeric=[]) == {
        "sex": None,
        "race": "typo 0",
    }
    encoded_df = features.one_hot_encode(
        participants_df.filter("id = 7"),
        features.count_categories(participants_df),
        ["id"],
    )
    assert list(collect_by_key(encoded_df.filter("feature_value = 1"), "feature")) == [
        "race_typo 7"
    ]
    with pytest.raises(TooManyRowsError):
        features.count_categories(participants_df, max_categories=19_999)


def test_validate_domain_ignores_absent_columns(spark):
    assert validate_domain(spark.sql("SELECT 3 AS BMI, 40 AS age")).first()[-3:] == (
        "bmi",
        1,
        False,
    )
    assert validate_domain(spark.range(1)).first()[-3:] == ("", 0, True)


def test_feature_names_fall_back_to_indices_on_length_mismatch(spark):
    values = [F.lit(float(i)) for i in range(4)]
    assembled_df = spark.range(1).select(
        features.assemble_features(values, ["a", "b", "c"])
    )
    assert features.feature_names(assembled_df) == ["x0", "x1", "x2", "x3"]


@pytest.fixture(scope="module")
def training(spark):
    return create_table_df(
        spark,
        "participants",
        [make_participant(1, age=10, sex="male"), make_participant(2, age=22)],
    )


def test_fitted_pipeline_round_trips_and_encodes_unseen_categories_as_zeros(
    spark, tmp_path, training
):
    pipeline_model = feature_stages().fit(training)
    pipeline_model.save(str(tmp_path / "stages"))
    test_df = create_table_df(
        spark,
        "participants",
        [make_participant(3, age=24, sex="F"), make_participant(4, age=None, sex=None)],
    )
    encoded_df = PipelineModel.load(str(tmp_path / "stages")).transform(test_df)
    assert encoded_df.collect() == pipeline_model.transform(test_df).collect()

    names = features.feature_names(encoded_df)
    unseen_row, imputed_row = (
        dict(zip(names, vector))
        for vector in collect_by_key(encoded_df, "participant_id", "features").values()
    )
    checked_names = ["age", "age_missing", "sex_Male", "sex_male"]
    assert (
        [unseen_row[name] for name in checked_names],
        [imputed_row[name] for name in checked_names],
    ) == ([2, 0, 0, 0], [0, 1, 1, 0])


def test_rule_and_missing_indicator_stages_are_optional(spark, training):
    pipeline_model = feature_stages(rules=False, flags=False).fit(training)
    encoded_df = pipeline_model.transform(
        create_table_df(spark, "participants", [make_participant(3, age=4)])
    )
    assert len(features.feature_names(encoded_df)) == 13 + 3
    assert encoded_df.first().features[0] == -2
