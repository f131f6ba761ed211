"""Predict churn: which of last week's posters will send no messages next week."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit

from tallyhall.functions.clock import WEEK, days_before
from tallyhall.models.saving import ROUNDING_DECIMALS, load_model, save_model
from tallyhall.plans.boards.measures import count_messages
from tallyhall.session import materialize
from tallyhall.settings import DEFAULT_SETTINGS, Settings
from tallyhall.sources.tables import MESSAGES
from tallyhall.sources.warehouse import Warehouse

FEATURES = {
    "volume": "ln(sum(messages) FILTER (WHERE week = 0))",
    "active_days": "ln(count_if(week = 0))",
    "days_silent": "min(age) FILTER (WHERE week = 0)",
    "volume_before": "log1p(sum(IF(week = 1, messages, 0)))",
    "active_days_before": "log1p(count_if(week = 1))",
}
DEFAULT_CHURN_RISK = 0.5


def build_churn_features(daily_counts: DataFrame) -> DataFrame:
    """Build features for users who posted in the last seven days, from their `messages` counts by `age` in days.

    `features` cover the last two weeks; days with a negative age are used only for the `churned` label.
    """
    user_features = (
        daily_counts.withColumn("week", floor(col("age") / WEEK.days))
        .groupBy("user_id")
        .agg(
            F.expr("sum(messages) FILTER (WHERE week = 0) AS recent_messages"),
            F.expr("min(age) >= 0 AS churned"),
            *(F.expr(expr).alias(name) for name, expr in FEATURES.items()),
        )
        .filter("recent_messages > 0")
    )
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(
        user_features
    )


def fit_churn_model(daily_counts: DataFrame) -> LogisticRegressionModel | None:
    """Train on features as of one week earlier, for which the churn labels are already known."""
    shifted_counts = daily_counts.filter("age >= 0").withColumn(
        "age", col("age") - WEEK.days
    )
    examples = build_churn_features(shifted_counts)
    # The features are small counts, so many examples are identical and can be aggregated into one weighted row.
    examples = materialize(
        examples.groupBy(
            "features", col("churned").cast("double").alias("label")
        ).count()
    )
    if examples.isEmpty():
        return None
    return LogisticRegression(weightCol="count", regParam=1e-3, maxIter=25).fit(
        examples
    )


def with_churn_risk(
    posters: DataFrame, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return posters.withColumn("risk", lit(DEFAULT_CHURN_RISK))
    return model.transform(posters).withColumn(
        "risk", F.round(vector_to_array("probability")[1], ROUNDING_DECIMALS)
    )


def poster_churn_model(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each active poster's churn risk as of a week ago, alongside the actual outcome."""
    warehouse = Warehouse(spark, data_dir, settings.warehouse)
    cutoff = settings.as_of - WEEK
    age = days_before(cutoff, "message_date").alias("age")
    daily_counts = materialize(
        count_messages(
            warehouse.read_after(MESSAGES, cutoff - 3 * WEEK), "user_id", age
        )
    )
    if model := fit_churn_model(daily_counts):
        save_model(warehouse, "poster_churn", model)
    scored = with_churn_risk(
        build_churn_features(daily_counts),
        load_model(warehouse, "poster_churn", LogisticRegressionModel),
    )
    return scored.select("user_id", "recent_messages", "churned", "risk")
