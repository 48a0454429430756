"""Time-based train/test split that holds out the last week of data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_DAYS = 7


def last_training_day(df: DataFrame, day_col: Column) -> Column:
    """Return the latest `day_col` in `df` minus `HELD_OUT_DAYS`, as a constant column."""
    max_day = df.select(F.max(day_col)).first()[0]
    return F.date_sub(F.lit(max_day).cast("date"), HELD_OUT_DAYS)
