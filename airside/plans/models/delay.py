"""Regression models for arrival delay in minutes.

The models are trained with delay outliers removed and use the actual delay cause as a feature, although it is
only known after landing. The forecast jobs measure performance without this target leakage.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import asc_nulls_last, col, lit, row_number, zeroifnull

from airside.functions.randomness import DEFAULT_SEED
from airside.ml import regressors
from airside.ml.features import DELAY_FEATURES, typical_delay_examples
from airside.ml.regressors import (
    FOREST_DEPTH,
    RegressionModel,
    RegressionSet,
    Regressor,
)
from airside.ml.training import SplitPoints
from airside.operators.joins import add_missing_labels
from airside.operators.metrics import regression_scores
from airside.operators.sampling import TEST_FRACTION
from airside.sources.reports import publish_report
from airside.sources.tables import read_table, create_small_df
from airside.sources.workspace import resolve_output_dir

_COEFFICIENTS_SCHEMA = "term string, coefficient double"


def _load_train_test_split(
    spark: SparkSession, data_dir: str, seed: int, test_share: float = TEST_FRACTION
) -> SplitPoints:
    examples = typical_delay_examples(read_table(spark, data_dir, "flights"))
    return SplitPoints.of(examples, DELAY_FEATURES, "arr_delay", seed, test_share)


def _fit_on_all(
    spark: SparkSession, data_dir: str, regressor: Regressor, seed: int = DEFAULT_SEED
) -> tuple[RegressionSet, RegressionModel]:
    train_set = RegressionSet.of(
        _load_train_test_split(spark, data_dir, seed, test_share=0.0)
    )
    return train_set, regressor.fit(train_set, seed)


def _fitted_values(train_set: RegressionSet, model: RegressionModel) -> DataFrame:
    return (
        model.predict(train_set.points)
        .select("id", "label", "prediction")
        .toDF("flight_id", "arr_delay", "fitted")
    )


def _fit_and_predict(
    spark: SparkSession, data_dir: str, regressor: Regressor, seed: int
) -> DataFrame:
    split = _load_train_test_split(spark, data_dir, seed)
    predictions = regressor.fit(RegressionSet.of(split), seed).predict(split.points)
    return predictions.select("id", "data_split", "label", "prediction").toDF(
        "flight_id", "data_split", "arr_delay", "pred_arr_delay"
    )


def linear_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit arrival delay by ordinary least squares on all flights and return the fitted values."""
    return _fitted_values(*_fit_on_all(spark, data_dir, regressors.LeastSquares()))


def ridge_delay(spark: SparkSession, data_dir: str, *, alpha: float = 0.3) -> DataFrame:
    """Fit a ridge regression of arrival delay and return its coefficients in minutes per standard deviation."""
    train_set, model = _fit_on_all(spark, data_dir, regressors.Ridge(alpha))
    coefficients = model.coefficients(spark, DELAY_FEATURES) if train_set.size else {}
    return create_small_df(spark, coefficients.items(), _COEFFICIENTS_SCHEMA)


def lasso_delay(
    spark: SparkSession, data_dir: str, *, alpha: float = 0.3, output: str | None = None
) -> DataFrame:
    """Fit a sparse model of arrival delay with a lasso penalty and return the fitted values.

    The ``selected_features`` report lists the features with non-zero coefficients.
    """
    train_set, model = _fit_on_all(spark, data_dir, regressors.Lasso(alpha))
    coefficients = model.coefficients(spark, DELAY_FEATURES)
    selected_features = [
        (name, coefficients[name]) for name in DELAY_FEATURES if coefficients[name]
    ]
    output_dir = resolve_output_dir(spark, "lasso_delay", output)
    publish_report(
        create_small_df(spark, selected_features, _COEFFICIENTS_SCHEMA),
        output_dir,
        "selected_features",
    )
    return _fitted_values(train_set, model)


def quadratic_delay(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict arrival delay by least squares on degree-2 polynomial features, including interaction terms."""
    return _fit_and_predict(spark, data_dir, regressors.LeastSquares(degree=2), seed)


def forest_delay(
    spark: SparkSession,
    data_dir: str,
    *,
    depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict arrival delay with a 100-tree random forest. Larger training sets support a ``depth`` of up to 30."""
    return _fit_and_predict(
        spark, data_dir, regressors.RegressionForest(depth=depth), seed
    )


def boosted_delay(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Predict arrival delay with gradient-boosted trees, the forecast's main regressor."""
    return _fit_and_predict(spark, data_dir, regressors.BoostedTrees(), seed)


def feature_importance(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Rank features by their share of the total squared error reduction in the gradient-boosted trees."""
    regressor = regressors.BoostedTrees()
    _, model = _fit_on_all(spark, data_dir, regressor, seed)
    ranked = sorted(
        regressor.importances(spark, model, DELAY_FEATURES).items(),
        key=lambda item: (-item[1], item[0]),
    )
    rows = [
        (name, importance, rank)
        for rank, (name, importance) in enumerate(ranked, start=1)
    ]
    return create_small_df(
        spark, rows, "feature string, importance double, importance_rank int"
    )


def compare_regressors(
    spark: SparkSession,
    data_dir: str,
    *,
    forest_depth: int = FOREST_DEPTH,
    seed: int = DEFAULT_SEED
) -> DataFrame:
    """Evaluate the five delay regressors on the same holdout set and flag the one with the lowest MSE."""
    split = _load_train_test_split(spark, data_dir, seed)
    train_set = RegressionSet.of(split)
    models = regressors.fit_regressors(
        regressors.delay_regressors(forest_depth), train_set, seed
    )
    predictions = regressors.predict_all(models, split.holdout).unpivot(
        "label", list(models), "model", "minutes"
    )
    scores = regression_scores(predictions, col("label"), col("minutes"), ["model"])
    return add_missing_labels(scores, "model", list(models)).select(
        "model",
        lit(train_set.size).cast("long").alias("n_train"),
        zeroifnull("n").alias("n_test"),
        "r_squared",
        "mse",
        "rmse",
        "mae",
        "mean_prediction",
        (row_number().over(Window.orderBy(asc_nulls_last("mse"), "model")) == 1).alias(
            "is_best"
        ),
    )
