"""Persistable ``pyspark.ml`` preprocessing and encoding stages for use ahead of any classifier."""

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from medlattice.operators.projection import with_derived_column
from medlattice.operators.selection import exact_medians
from medlattice.sources.inputs import CATEGORY_INPUTS, NUMERIC_INPUTS
from medlattice.sources.scratch import cached
from medlattice.trials import features
from medlattice.trials.preparation import (
    MISSING_SUFFIX,
    STANDARD_PREPARATION,
    Preparation,
    missing_indicators,
    nan_to_null,
)


class ClinicalRules(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Applies a ``Preparation``: scales adherence to a proportion, clamps age, nulls visit 2 if visit 1 is missing."""

    settings = Param(Params._dummy(), "settings", "the preparation's settings, as JSON")

    def __init__(self, preparation: Preparation = STANDARD_PREPARATION):
        super().__init__()
        self._set(settings=json.dumps(asdict(preparation)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return Preparation(**json.loads(self.getOrDefault(self.settings))).apply(
            dataset
        )


class MissingFlags(
    Transformer, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Adds a 0/1 missing-value flag for each input column present in the dataset."""

    def __init__(self, columns: Sequence[str] = NUMERIC_INPUTS):
        super().__init__()
        self._set(inputCols=list(columns))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return missing_indicators(dataset, self.getInputCols())


class FeatureEncoder(
    Estimator, HasInputCols, DefaultParamsReadable, DefaultParamsWritable
):
    """Fits imputation, standard scaling (numeric columns and their missing-value flags) and one-hot encoding."""

    categoryCols = Param(
        Params._dummy(), "categoryCols", "the columns to encode as indicators"
    )
    maxCategories = Param(
        Params._dummy(),
        "maxCategories",
        "the number of indicators beyond which fitting fails",
    )

    def __init__(
        self,
        numeric: Sequence[str] = NUMERIC_INPUTS,
        categorical: Sequence[str] = CATEGORY_INPUTS,
        max_categories: int = features.MAX_CATEGORIES,
    ):
        super().__init__()
        self._set(
            inputCols=list(numeric),
            categoryCols=list(categorical),
            maxCategories=max_categories,
        )

    def _fit(self, dataset: DataFrame) -> "FeatureEncoderModel":
        numeric_cols = self.getInputCols()
        categorical_cols = self.getOrDefault(self.categoryCols)
        flag_cols = [
            name + MISSING_SUFFIX
            for name in numeric_cols
            if name + MISSING_SUFFIX in dataset.columns
        ]
        with cached(
            nan_to_null(dataset.select(*numeric_cols, *flag_cols, *categorical_cols))
        ) as train_df:
            categories = features.count_categories(
                train_df, categorical_cols, self.getOrDefault(self.maxCategories)
            )
            medians = {
                name: median or 0.0
                for name, median in exact_medians(train_df, numeric_cols).items()
            }
            scales = features.fit_scaling_params(
                features.impute(train_df, medians), [*numeric_cols, *flag_cols]
            )
        scales = {
            name: scale._replace(mean=scale.mean or 0.0)
            for name, scale in scales.items()
        }
        return FeatureEncoderModel(
            {"medians": medians, "scales": scales, "categories": categories}
        )


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds a dense ``features`` vector with named attributes: standardized numeric values, then one-hot indicators."""

    statistics = Param(
        Params._dummy(),
        "statistics",
        "the fitted medians, scales and categories, as JSON",
    )

    def __init__(self, statistics: dict | None = None):
        super().__init__()
        self._set(statistics=json.dumps(statistics))

    @property
    def _fitted(self) -> dict:
        return json.loads(self.getOrDefault(self.statistics))

    def feature_rows(self, dataset: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the ``transform`` features in long format, one row per vector index, without building the vector."""
        scales = self._fitted["scales"]
        categories = self._fitted["categories"]
        values = F.concat(F.array(*scales), features.one_hot(categories))
        names = [*scales, *features.indicator_names(categories)]
        return features.feature_rows(
            self._filled_and_scaled(dataset), keys, values, names
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_cols = list(self._fitted["scales"])
        vector = features.assemble_features(
            [*map(F.col, numeric_cols)], numeric_cols, self._fitted["categories"]
        )
        return with_derived_column(dataset, self._filled_and_scaled, vector)

    def _filled_and_scaled(self, df: DataFrame) -> DataFrame:
        stats = self._fitted
        fill_values = stats["medians"] | features.most_frequent(stats["categories"])
        return features.standard_scale(
            features.impute(nan_to_null(df), fill_values), stats["scales"], suffix=""
        )


def feature_stages(rules: bool = True, flags: bool = True) -> Pipeline:
    """Build a pipeline that encodes raw participant records as feature vectors, with optional rule and flag stages."""
    stages = [ClinicalRules()] if rules else []
    if flags:
        stages.append(MissingFlags())
    return Pipeline(stages=[*stages, FeatureEncoder()])


def feature_matrix(
    pipeline_model: PipelineModel, df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply a fitted ``feature_stages`` pipeline and return one row per record and feature index."""
    *preprocessing_stages, encoder = pipeline_model.stages
    return encoder.feature_rows(PipelineModel(preprocessing_stages).transform(df), keys)
