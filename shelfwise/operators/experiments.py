"""A/B tests of recommendation lists, with users as the unit of randomisation and analysis."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.functions.ordering import DEFAULT_SEED
from shelfwise.functions.times import (
    MICROSECONDS_PER_UNIT,
    to_epoch_micros,
    to_time_bucket,
)
from shelfwise.operators.matrix import PAIR_COLUMNS
from shelfwise.plans.joins import skew_safe_join

ARMS = ("control", "treatment")
METRICS = ("ctr", "dwell", "downstream_reads")


def arm(experiment: str = "ab", seed: int = DEFAULT_SEED) -> Column:
    """Assign an experiment arm by hashing `user_id` into a deterministic 50/50 split."""
    user_hash = F.md5(
        F.concat(F.lit(f"{experiment}:{seed}:"), F.col("user_id").cast("string"))
    )
    return F.when(user_hash < "8", "control").otherwise("treatment")


def first_clicks(impressions: DataFrame, views: DataFrame) -> DataFrame:
    """Return `(request_id, seq)` for each request's first view of a listed article within an hour.

    `impressions` has one `(request_id, user_id, requested_at, article_id)` row per list entry.
    Impressions and views are unioned and scanned in time order within hourly buckets, which avoids
    a many-to-many join for highly active users.
    """
    hour = to_time_bucket("at", "hour")
    impression_events = impressions.select(
        "request_id", *PAIR_COLUMNS, to_epoch_micros("requested_at").alias("at")
    )
    view_events = views.select(
        "seq", *PAIR_COLUMNS, to_epoch_micros("viewed_at").alias("at")
    ).dropna()
    timeline = impression_events.withColumn(
        "hour", F.explode(F.array(hour, hour + 1))
    ).unionByName(
        view_events.withColumns({"hour": hour, "view": F.struct("at", "seq")}),
        allowMissingColumns=True,
    )
    latest_first = Window.partitionBy(*PAIR_COLUMNS, "hour").orderBy(
        F.desc("at"), F.asc_nulls_first("seq")
    )
    return (
        timeline.withColumn("next", F.min("view").over(latest_first))
        .filter(
            f"request_id IS NOT NULL AND next.at - at <= {MICROSECONDS_PER_UNIT['hour']}"
        )
        .groupBy("request_id")
        .agg(F.min("next")["seq"].alias("seq"))
    )


def request_outcomes(
    requests: DataFrame, clicks: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Add a `clicked` flag and the click's `seq`, `dwell` and `downstream_reads` to requests."""
    click_metrics = skew_safe_join(
        clicks, sessions.select("seq", "dwell", "downstream_reads"), "seq", "left"
    )
    outcomes = requests.join(click_metrics, "request_id", "left")
    return outcomes.withColumn("clicked", F.col("seq").isNotNull())


def compare_arms(outcomes: DataFrame) -> DataFrame:
    """Compare arms per metric: user counts, means of user means, difference and standard error."""
    user_metrics = outcomes.withColumn("ctr", F.col("clicked").cast("int")).groupBy(
        "user_id", "arm"
    )
    user_metrics = user_metrics.agg(
        *(F.avg(metric).alias(metric) for metric in METRICS)
    )

    def compare_metric(metric: str) -> Column:
        control, treatment = (
            F.when(F.col("arm") == name, F.col(metric)) for name in ARMS
        )
        variance = sum(
            F.try_divide(F.var_samp(values), F.count(values))
            for values in (control, treatment)
        )
        return F.struct(
            F.lit(metric).alias("metric"),
            F.count(control).alias("control_users"),
            F.avg(control).alias("control_mean"),
            F.count(treatment).alias("treatment_users"),
            F.avg(treatment).alias("treatment_mean"),
            (F.avg(treatment) - F.avg(control)).alias("difference"),
            F.sqrt(variance).alias("std_error"),
        )

    return user_metrics.agg(
        F.array(*map(compare_metric, METRICS)).alias("rows")
    ).select(F.inline("rows"))
