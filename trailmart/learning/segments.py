"""Visitor segmentation by hit volume, visit frequency and topic diversity."""

from functools import partial
from itertools import product

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.functions.times import day_of
from trailmart.operators.visits import filter_identified_hits
from trailmart.plans.combine import run_together
from trailmart.plans.ordered import with_row_number
from trailmart.plans.snapshots import snapshot

_FEATURE_COLUMNS = ["hits", "active_days", "topics"]
_INIT_MODES = ("k-means||", "random")
_SEEDS_PER_ATTEMPT = 2
_MAX_ATTEMPTS = 5


def segment_visitors(star_df: DataFrame, num_segments: int = 5) -> DataFrame:
    """Return each visitor's `hits`, `active_days`, number of distinct `topics` and `segment`.

    Segments are k-means clusters of the three log-transformed features, numbered from least to
    most active. Visitors with identical features are fitted as one weighted point, so the training
    set barely grows with the number of visitors.
    """
    visitors_df = snapshot(
        filter_identified_hits(star_df)
        .groupBy("sessionid")
        .agg(
            F.count("*").alias("hits"),
            F.count_distinct(day_of("time")).alias("active_days"),
            F.count_distinct("url").alias("topics"),
        )
    )
    points_df = snapshot(
        visitors_df.groupBy(*_FEATURE_COLUMNS).agg(F.count("*").alias("weight"))
    )
    if points_df.count() <= num_segments:
        numbered_df = with_row_number(points_df, "number", _FEATURE_COLUMNS)
        segment = (F.col("number") - 1).cast("int").alias("segment")
        return visitors_df.join(numbered_df, _FEATURE_COLUMNS).select(
            *visitors_df.columns, segment
        )

    features = array_to_vector(F.array(*[F.log1p(name) for name in _FEATURE_COLUMNS]))
    model = _fit_best_model(points_df.withColumn("features", features), num_segments)
    activity_scores = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_activity = F.lit(
        sorted(range(num_segments), key=activity_scores.__getitem__)
    )
    segment = (F.array_position(clusters_by_activity, F.col("prediction")) - 1).cast(
        "int"
    )
    clustered_df = model.transform(visitors_df.withColumn("features", features))
    return clustered_df.select(*visitors_df.columns, segment.alias("segment"))


def _fit_best_model(points_df: DataFrame, num_segments: int) -> KMeansModel:
    """Return the lowest-cost model of several k-means runs, ignoring runs with an empty cluster."""

    def fit_kmeans(init_mode: str, seed: int) -> KMeansModel | None:
        estimator = KMeans(
            k=num_segments,
            initMode=init_mode,
            seed=seed,
            maxIter=100,
            weightCol="weight",
        )
        model = estimator.fit(points_df)
        return model if all(model.summary.clusterSizes) else None

    for first_seed in range(0, _MAX_ATTEMPTS * _SEEDS_PER_ATTEMPT, _SEEDS_PER_ATTEMPT):
        seeds = range(first_seed, first_seed + _SEEDS_PER_ATTEMPT)
        fit_tasks = [
            partial(fit_kmeans, init_mode, seed)
            for init_mode, seed in product(_INIT_MODES, seeds)
        ]
        if models := [
            model for model in run_together(points_df.sparkSession, fit_tasks) if model
        ]:
            return min(models, key=lambda model: model.summary.trainingCost)
    raise RuntimeError(
        f"every run of k-means left one of the {num_segments} segments empty"
    )
