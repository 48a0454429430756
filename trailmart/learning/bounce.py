"""Bounce prediction from the first hit of a visit."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.times import day_of
from trailmart.learning.holdout import last_training_day
from trailmart.operators.visits import ENTRY_KEYS, visits_with_entry_keys
from trailmart.plans.snapshots import snapshot

_NUM_FEATURES = 1 << 14
# Precision of the prior on each weight (L2). Prevents overfitting to rare districts and topics.
_PRIOR_PRECISION = 25.0


def predict_bounce(star_df: DataFrame) -> DataFrame:
    """Predict the bounce probability of each visit that started in the last seven days.

    Returns the actual outcome (`bounced`) and the predicted probability (`chance`). A logistic
    regression is trained on earlier visits, using the hour, weekday and four dimension keys of the
    first hit as features. The probability defaults to 0.5 when there is no training data.
    """
    feature_exprs = {name: F.col(name) for name in ENTRY_KEYS}
    feature_exprs |= {
        "hour": F.hour("visit_start"),
        "weekday": F.weekday(day_of("visit_start")),
    }
    categorical_cols = [
        F.coalesce(expr.cast("string"), F.lit("none")).alias(name)
        for name, expr in feature_exprs.items()
    ]
    visits_df = snapshot(
        visits_with_entry_keys(star_df).select(
            "sessionid",
            "visit_start",
            (F.col("hits") == 1).alias("bounced"),
            *categorical_cols,
        )
    )
    hasher = FeatureHasher(
        inputCols=list(feature_exprs), outputCol="features", numFeatures=_NUM_FEATURES
    )
    labeled_df = hasher.transform(visits_df).withColumn(
        "label", F.col("bounced").cast("double")
    )
    is_training = day_of("visit_start") <= last_training_day(
        visits_df, day_of("visit_start")
    )
    train_df = labeled_df.filter(is_training)
    holdout_df = labeled_df.filter(~is_training)

    probability = F.lit(0.5)
    if train_count := train_df.count():
        estimator = LogisticRegression(
            regParam=_PRIOR_PRECISION / train_count, standardization=False, tol=1e-4
        )
        holdout_df = estimator.fit(train_df).transform(holdout_df)
        probability = F.coalesce(
            F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0)
        )
    return holdout_df.select(
        "sessionid", "visit_start", "bounced", probability.alias("chance")
    )
