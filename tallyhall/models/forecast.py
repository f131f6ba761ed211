"""Forecast each group's message count for the next week."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, greatest, lit

from tallyhall.functions.clock import WEEK, days_before
from tallyhall.models.saving import ROUNDING_DECIMALS, load_model, save_model
from tallyhall.plans.boards.measures import count_messages
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import MESSAGES
from tallyhall.sources.warehouse import Warehouse

# Inclusive age ranges, in days, over which messages are summed. Negative ages are in the future.
WINDOW_DAY_RANGES = {
    "actual": (-7, -1),
    "last_week": (0, 6),
    "last_days": (0, 2),
    "week_before": (7, 13),
}
FEATURES = ["last_week", "last_days", "week_before"]

# One week is a small training set, so the predicted change is damped towards the no-change baseline.
DAMPING_FACTORS = (0.25, 0.5, 0.75)


def build_forecast_features(daily_counts: DataFrame) -> DataFrame:
    """Build windowed sums for every group with history, from its `messages` counts by `age` in days."""
    window_sums = (
        expr(f"sum(IF(age BETWEEN {min_age} AND {max_age}, messages, 0)) AS {name}")
        for name, (min_age, max_age) in WINDOW_DAY_RANGES.items()
    )
    group_totals = (
        daily_counts.groupBy("group_id")
        .agg(*window_sums, F.max("age").alias("oldest"))
        .filter("oldest >= 0")
    )
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        group_totals
    )


def shift_back_one_week(daily_counts: DataFrame) -> DataFrame:
    """Drop future days and move the cutoff back one week, so the last observed week becomes the forecast horizon."""
    return daily_counts.filter("age >= 0").withColumn("age", col("age") - WEEK.days)


def fit_forecast_model(daily_counts: DataFrame) -> LinearRegressionModel | None:
    """Regress the latest week-over-week change on features as of one week earlier.

    High-volume groups have higher variance, so examples are weighted inversely to their message volume.
    """
    examples = materialize(
        build_forecast_features(shift_back_one_week(daily_counts)).selectExpr(
            "features",
            "double(actual - last_week) AS label",
            "1 / (last_week + week_before + 1) AS weight",
        )
    )
    if examples.filter("label != 0").isEmpty():
        return None
    return LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    ).fit(examples)


def with_forecast(
    features_df: DataFrame,
    model: LinearRegressionModel | None,
    damping_factor: Column | float,
) -> DataFrame:
    """Add the damped `forecast` column. If there was too little history to fit a model, predict no change."""
    predictions = (
        model.transform(features_df)
        if model
        else features_df.withColumn("prediction", lit(0.0))
    )
    forecast = greatest(col("last_week") + col("prediction") * damping_factor, lit(0.0))
    return predictions.withColumn("forecast", F.round(forecast, ROUNDING_DECIMALS))


def select_damping_factor(daily_counts: DataFrame) -> float:
    """Return the damping factor with the lowest absolute error in a backtest on the last week."""
    backtest_counts = shift_back_one_week(daily_counts)
    trials = build_forecast_features(backtest_counts).withColumn(
        "trust", explode(lit(list(DAMPING_FACTORS)))
    )
    errors = (
        with_forecast(trials, fit_forecast_model(backtest_counts), col("trust"))
        .groupBy("trust")
        .agg(F.round(F.sum(F.abs(col("forecast") - col("actual"))), 2).alias("error"))
    )
    return min(
        ((error, factor) for factor, error in errors.collect()),
        default=(0, DAMPING_FACTORS[0]),
    )[1]


def group_activity_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each group's seven-day message forecast as of a week ago, alongside the actual count."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    age = days_before(settings.as_of - WEEK, "message_date").alias("age")
    daily_counts = materialize(
        count_messages(warehouse.read(MESSAGES), "group_id", age)
    )
    if model := fit_forecast_model(daily_counts):
        save_model(warehouse, "group_activity", model)
    model = load_model(warehouse, "group_activity", LinearRegressionModel)
    forecasts = with_forecast(
        build_forecast_features(daily_counts),
        model,
        select_damping_factor(daily_counts),
    )
    return forecasts.select("group_id", "last_week", "actual", "forecast")
