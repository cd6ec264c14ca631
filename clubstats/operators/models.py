"""MLlib models over current activities. Each is trained on data before a cutoff date and tested on the rest."""

from datetime import date, timedelta

from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    ProbabilisticClassifier,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubstats.functions.sports import CYCLING, ON_FOOT, RACE, type_family
from clubstats.functions.units import finite_or_null
from clubstats.operators.clustering import fit_centroids, nearest_centroid
from clubstats.operators.ordering import exact_medians
from clubstats.operators.relational import filter_not_null, lookup_join
from clubstats.sources.storage import checkpoint, generate_temp_path, stage

SEED = 2023
# Just below the natural log of the largest double, so exp() doesn't overflow.
MAX_EXPONENT = 709.0
# An athlete is recently active if they have an activity within this many days before the cutoff.
RECENT_DAYS = 28


def predict_family(activities: DataFrame, cutoff: date) -> DataFrame:
    """Classify activities as cycling or foot sports from metrics alone. Races can be either, so are only scored."""
    family = type_family(F.col("activity_type"))
    moving_time = F.col("moving_time")
    features = (
        F.try_divide("distance", moving_time),
        F.col("distance"),
        F.try_divide("elapsed_time", moving_time),
        F.try_divide("elevation_gain", "distance"),
        F.col("average_heart_rate"),
    )
    examples = checkpoint(
        filter_not_null(activities, "activity_date")
        .filter(
            (F.col("distance") > 0)
            & (moving_time > 0)
            & (family.isNotNull() | (F.col("activity_type") == RACE))
        )
        .select(
            "activity_id",
            _data_split(family, cutoff),
            family.alias("family"),
            (family == CYCLING).cast("double").alias("label"),
            # Impute a sentinel below all real values, so trees can split on missing features.
            _assemble_features(*features, missing=-1.0),
        )
    )
    classifier = RandomForestClassifier(
        numTrees=12, maxDepth=5, featureSubsetStrategy="all", seed=SEED
    )
    scored = _with_probability(
        examples,
        classifier,
        training=examples.filter(F.col("data_split") == "train"),
        balance=True,
    )
    predicted = (
        F.when(F.col("probability") >= 0.5, CYCLING)
        .otherwise(ON_FOOT)
        .alias("predicted_family")
    )
    probability = F.col("probability").alias("cycling_probability")
    return scored.select("activity_id", "data_split", "family", predicted, probability)


def family_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test accuracy of :func:`predict_family` for each family."""
    is_correct = (F.col("family") == F.col("predicted_family")).cast("double")
    test_rows = predictions.filter(F.col("data_split") == "test")
    return test_rows.groupBy("family").agg(
        F.count("*").alias("test_rows"), F.avg(is_correct).alias("accuracy")
    )


def estimate_calories(activities: DataFrame, cutoff: date) -> DataFrame:
    """Estimate calories as moving time times a burn rate learned from sport, heart rate and power."""
    moving_time = F.col("moving_time")
    examples = checkpoint(
        filter_not_null(activities, "activity_date")
        .filter(moving_time > 0)
        .select(
            "activity_id",
            _data_split(F.col("calories"), cutoff),
            "calories",
            "activity_type",
            "moving_time",
            finite_or_null(F.log(F.try_divide("calories", moving_time))).alias("label"),
            finite_or_null(F.log("average_heart_rate")).alias("pulse"),
            finite_or_null(F.log("average_watts")).alias("power"),
            F.log1p(F.try_divide("distance", moving_time)).alias("speed"),
            F.log1p(F.try_divide("elevation_gain", moving_time)).alias("climb"),
        )
    )
    is_training = (F.col("data_split") == "train") & F.col("label").isNotNull()
    overall_rate = examples.filter(is_training).agg(F.avg("label")).first()[0]
    if overall_rate is None:
        return examples.select(
            "activity_id",
            "data_split",
            "calories",
            F.lit(0.0).alias("estimated_calories"),
        )

    # Target-encode the sport as its mean log rate, which needs a join but no list of sports. The
    # interaction term lets measured power supersede the sport.
    sport_rates = stage(
        examples.filter(is_training)
        .groupBy("activity_type")
        .agg(F.avg("label").alias("rate"))
    )
    rate = F.coalesce("rate", F.lit(overall_rate))
    has_heart_rate, has_power = (
        F.col(name).isNotNull().cast("double") for name in ("pulse", "power")
    )
    features = (
        rate,
        has_heart_rate,
        has_power,
        has_power * rate,
        *map(F.col, ("pulse", "power", "speed", "climb")),
    )
    featurized = lookup_join(examples, sport_rates, ["activity_type"]).select(
        "*", _assemble_features(*features)
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        featurized.filter(is_training)
    )
    exponent = F.least(F.col("prediction") + F.log(moving_time), F.lit(MAX_EXPONENT))
    estimate = (
        F.when(moving_time > 0, F.exp(exponent))
        .otherwise(0.0)
        .alias("estimated_calories")
    )
    return model.transform(featurized).select(
        "activity_id", "data_split", "calories", estimate
    )


def calorie_errors(estimates: DataFrame) -> DataFrame:
    """Compute the mean absolute test error of :func:`estimate_calories` and of a training-median baseline."""
    split = F.col("data_split")
    calories = F.col("calories")
    median = exact_medians(
        estimates.filter(split == "train"), "median", "calories", ["data_split"]
    )
    return estimates.filter(split == "test").agg(
        F.count("*").alias("test_rows"),
        F.avg(F.abs(calories - F.col("estimated_calories"))).alias("model_error"),
        F.avg(F.abs(calories - median.select("median").scalar())).alias("median_error"),
    )


def segment_athletes(activities: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster athletes by the standardised logarithms of their activity count, distance and speed."""
    feature_names = ("activities", "mean_distance", "mean_speed")
    athletes = checkpoint(
        filter_not_null(activities, "athlete_id")
        .filter((F.col("distance") > 0) & (F.col("moving_time") > 0))
        .groupBy("athlete_id")
        .agg(
            F.count("*").alias("activities"),
            F.avg("distance").alias("mean_distance"),
            (F.sum("distance") / F.sum("moving_time")).alias("mean_speed"),
        )
    )
    # Round so that floating-point noise from summation order isn't mistaken for variance.
    log_features = [F.round(finite_or_null(F.log(name)), 9) for name in feature_names]
    means, stddevs = athletes.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return athletes.withColumn("segment", F.lit(0))

    standardised = (
        F.try_divide(x - mean, F.lit(sd))
        for x, mean, sd in zip(log_features, means, stddevs)
    )
    points = checkpoint(
        athletes.withColumn(
            "point", F.array(*(F.zeroifnull(F.round(x, 6)) for x in standardised))
        )
    )
    centroids = fit_centroids(
        points,
        [F.col("point")[axis] for axis in range(len(feature_names))],
        "athlete_id",
        num_segments,
    )
    return points.withColumn("segment", nearest_centroid("point", centroids)).drop(
        "point"
    )


def predict_inactivity(
    activities: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict each recently active athlete's risk of logging no activity in the ``horizon_days`` from ``cutoff``.

    The model is trained on a cutoff one horizon earlier, whose labels are known by ``cutoff``.
    ``went_inactive`` is the actual outcome; it is not used to compute the risk.
    """
    valid_activities = filter_not_null(activities, "athlete_id", "activity_date")
    daily_counts = checkpoint(
        valid_activities.groupBy(
            "athlete_id", F.to_date("activity_date").alias("day")
        ).count()
    )
    training = checkpoint(
        _build_inactivity_features(
            daily_counts, cutoff - timedelta(days=horizon_days), horizon_days
        )
    )
    classifier = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-5)
    scored = _with_probability(
        _build_inactivity_features(daily_counts, cutoff, horizon_days),
        classifier,
        training=training,
    )
    risk = F.col("probability").alias("risk")
    return scored.select(
        "athlete_id", "recent_activities", "days_idle", "went_inactive", risk
    )


def _build_inactivity_features(
    daily_counts: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    age_days = F.datediff(F.lit(cutoff), "day")

    def count_activities(lookback_days: int) -> Column:
        return F.sum(
            F.when(age_days.between(1, lookback_days), F.col("count")).otherwise(0)
        )

    athlete_stats = daily_counts.groupBy("athlete_id").agg(
        count_activities(RECENT_DAYS).alias("recent_activities"),
        count_activities(7).alias("last_week"),
        F.min(F.when(age_days > 0, age_days)).alias("days_idle"),
        (~F.bool_or(age_days.between(1 - horizon_days, 0))).alias("went_inactive"),
    )
    return athlete_stats.filter(F.col("recent_activities") > 0).select(
        "*",
        F.col("went_inactive").cast("double").alias("label"),
        _assemble_features(
            F.col("days_idle"),
            F.log("days_idle"),
            F.log("recent_activities"),
            F.log1p("last_week"),
        ),
    )


def _data_split(target: Column, cutoff: date) -> Column:
    before_cutoff = F.to_date("activity_date") < F.lit(cutoff)
    return (
        F.when(target.isNull(), "apply")
        .when(before_cutoff, "train")
        .otherwise("test")
        .alias("data_split")
    )


def _assemble_features(*features: Column, missing: float = 0.0) -> Column:
    imputed = (
        F.coalesce(finite_or_null(feature.cast("double")), F.lit(missing))
        for feature in features
    )
    return array_to_vector(F.array(*imputed)).alias("features")


def _with_probability(
    rows: DataFrame,
    classifier: ProbabilisticClassifier,
    training: DataFrame,
    balance: bool = False,
) -> DataFrame:
    """Add the ``probability`` of label 1. Fall back to the smoothed class prior if ``training`` lacks either class."""
    total, positives = training.agg(
        F.count("*"), F.count_if(F.col("label") == 1)
    ).first()
    if positives in (0, total):
        return rows.withColumn("probability", F.lit((positives + 1) / (total + 2)))
    if balance:
        class_weight = (
            total
            / 2
            / F.when(F.col("label") == 1, positives).otherwise(total - positives)
        )
        classifier = classifier.setWeightCol("weight")
        training = training.withColumn("weight", class_weight)
    scored = _strip_training_summary(
        classifier.fit(training), rows.sparkSession
    ).transform(rows)
    return scored.withColumn("probability", vector_to_array(F.col("probability"))[1])


def _strip_training_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload the model to drop its training summary.

    The summary references the session, and a session that has ever observed a metric can't be serialized for tasks.
    """
    model_path = generate_temp_path(spark, "model")
    model.write().session(spark).save(model_path)
    return type(model).read().session(spark).load(model_path)
