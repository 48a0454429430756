"""Hourly page-view forecasting."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trailmart.analytics.traffic import hourly_pv, fill_missing_hours
from trailmart.functions.times import at_hour
from trailmart.learning.holdout import last_training_day
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import snapshot

_RECENT_DAYS = 14
# Each factor is shrunk towards 1 by a prior equivalent to this many days of average traffic.
_WEEKDAY_PRIOR_DAYS = 3
_LEVEL_PRIOR_DAYS = 14


def forecast_hourly_pv(star_df: DataFrame) -> DataFrame:
    """Return the actual `pv` and the `forecast` for each hour of the last seven days.

    The forecast is fitted on earlier days. It multiplies an hour-of-day baseline by a weekday
    factor and a level factor from the last two training weeks. The baseline averages the mean and
    the median to reduce the effect of outages and spikes. Hours without hits count as 0.
    """
    hourly_pv_df = snapshot(hourly_pv(star_df))
    cutoff = last_training_day(hourly_pv_df, F.col("day"))
    date_range = F.sequence(F.least(F.min("day"), F.date_add(cutoff, 1)), F.max("day"))
    days_df = hourly_pv_df.select(F.explode(date_range).alias("day"))
    days_before_cutoff = F.datediff(cutoff, "day")
    train_pv = F.when(days_before_cutoff >= 0, F.col("pv"))
    # Window sizes are bounded by the date range: one row per hour, regardless of traffic volume.
    global_window = Window.partitionBy()
    mean_pv = F.avg(train_pv).over(global_window)

    def compute_factor(
        observed_pv: Column, window: WindowSpec, prior_days: int
    ) -> Column:
        prior_hours = 24 * prior_days
        total = (
            F.coalesce(F.sum(observed_pv).over(window), F.lit(0))
            + prior_hours * mean_pv
        )
        return F.try_divide(
            total, (F.count(observed_pv).over(window) + prior_hours) * mean_pv
        )

    hour_window = Window.partitionBy("hour")
    baseline = (
        F.avg(train_pv).over(hour_window) + F.median(train_pv).over(hour_window)
    ) / 2
    forecast = (
        baseline
        * compute_factor(
            train_pv, Window.partitionBy(F.weekday("day")), _WEEKDAY_PRIOR_DAYS
        )
        * compute_factor(
            F.when(days_before_cutoff < _RECENT_DAYS, train_pv),
            global_window,
            _LEVEL_PRIOR_DAYS,
        )
    )
    return (
        fill_missing_hours(union_all([hourly_pv_df, days_df]))
        .withColumn("forecast", F.coalesce(forecast, F.lit(0.0)))
        .filter(days_before_cutoff < 0)
        .select(at_hour("day", "hour").alias("hour_start"), "pv", "forecast")
    )
