"""Topic recommendations using item-based collaborative filtering on co-occurrence counts."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmart.analytics.audience import get_visitor_topics
from trailmart.functions.times import day_of
from trailmart.learning.holdout import last_training_day
from trailmart.operators.visits import filter_identified_hits
from trailmart.plans.cooccurrence import count_cooccurrences
from trailmart.plans.ordered import top_n_per_group, with_row_number
from trailmart.plans.snapshots import snapshot

# Smooth each topic with a prior of this many average readers to limit the influence of rare topics.
_PRIOR_READERS = 200


def recommend_topics(
    star_df: DataFrame, count: int = 3, max_matrix_topics: int = 1000
) -> DataFrame:
    """Return the top `count` unread topics (`columnid`) per visitor, ranked by `position`.

    The last seven days are held out. A candidate's score is the smoothed P(candidate | topic),
    summed over the topics the visitor has read. With up to `max_matrix_topics` topics, each task
    receives these probabilities as a matrix and scores its visitors in one pass. With more topics,
    an equivalent join-based implementation is used.
    """
    hits_df = filter_identified_hits(star_df).filter(F.col("url").isNotNull())
    train_df = hits_df.filter(
        day_of("time") <= last_training_day(hits_df, day_of("time"))
    )
    readers_df = snapshot(get_visitor_topics(train_df))
    cooccurrences_df = snapshot(count_cooccurrences(readers_df, "topics"))
    use_matrix = cooccurrences_df.filter("low = high").count() <= max_matrix_topics
    return (_recommend_with_matrix if use_matrix else _recommend_with_joins)(
        readers_df, cooccurrences_df, count
    )


def _recommend_with_matrix(
    readers: DataFrame, together: DataFrame, count: int
) -> DataFrame:
    low_ids, high_ids, pair_counts = (
        column.to_numpy() for column in together.toArrow().columns
    )
    topic_ids = np.unique(low_ids)
    row_indices, col_indices = np.searchsorted(topic_ids, [low_ids, high_ids])
    cooccurrences = np.zeros((len(topic_ids), len(topic_ids)))
    cooccurrences[row_indices, col_indices] = cooccurrences[
        col_indices, row_indices
    ] = pair_counts
    reader_counts = np.diag(cooccurrences)
    probabilities = (
        cooccurrences + _PRIOR_READERS * reader_counts / readers.count()
    ) / (reader_counts + _PRIOR_READERS)[:, None]

    @F.arrow_udf("ARRAY<BIGINT>")
    def get_top_unread_topics(topics: pa.Array) -> pa.Array:
        is_read = np.zeros((len(topics), len(topic_ids)), bool)
        is_read[
            topics.value_parent_indices(), np.searchsorted(topic_ids, topics.flatten())
        ] = True
        scores = np.where(is_read, -1, is_read @ probabilities).astype(np.float32)
        top_indices = np.argsort(-scores, kind="stable")[:, :count]
        is_unread = ~np.take_along_axis(is_read, top_indices, axis=1)
        offsets = np.append(0, is_unread.sum(axis=1).cumsum())
        return pa.ListArray.from_arrays(offsets, topic_ids[top_indices[is_unread]])

    ranked_df = readers.select(
        "sessionid", F.posexplode(get_top_unread_topics("topics"))
    )
    return ranked_df.selectExpr("sessionid", "pos + 1 AS position", "col AS columnid")


def _recommend_with_joins(
    readers: DataFrame, together: DataFrame, count: int
) -> DataFrame:
    """Compute recommendations with joins, scoring each distinct topic set only once."""
    popularity_df = _popularity(together, readers.count())
    topic_sets_df = snapshot(
        readers.select("topics")
        .distinct()
        .withColumn("taste", F.monotonically_increasing_id())
    )
    # Scoring fans out the rows, so repartition explicitly even when the input is small.
    num_partitions = int(readers.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored_df = _score_unread(
        topic_sets_df.repartition(num_partitions, "taste"),
        together,
        popularity_df,
        count,
    )
    top_topics_df = top_n_per_group(
        scored_df, count, ["taste"], [F.desc("score"), "columnid"]
    )
    recommendations_df = top_topics_df.groupBy("taste").agg(
        F.collect_list(F.struct("position", "columnid")).alias("top")
    )
    return readers.join(
        snapshot(topic_sets_df.join(recommendations_df, "taste")), "topics"
    ).select("sessionid", F.inline("top"))


def _popularity(together: DataFrame, num_visitors: int) -> DataFrame:
    """Return each topic's number of `readers`, `share` of all visitors and 1-based `rank`."""
    topics_df = together.filter("low = high").selectExpr(
        "low AS columnid", "sets AS readers", "-sets AS rarity"
    )
    ranked_df = with_row_number(topics_df, "rank", ["rarity", "columnid"])
    return snapshot(ranked_df.withColumn("share", F.col("readers") / num_visitors))


def _score_unread(
    topic_sets_df: DataFrame, together: DataFrame, popularity_df: DataFrame, count: int
) -> DataFrame:
    """Return a `score` for each candidate topic (`columnid`) of each topic set (`taste`).

    Candidates are the unread topics that co-occur with a topic in the set, plus the most popular
    unread topics, since topics with no co-occurrences are scored by popularity alone.
    """
    read_topics_df = topic_sets_df.withColumn("own", F.explode("topics"))
    weights_df = popularity_df.select(
        F.col("columnid").alias("own"),
        (1 / (F.col("readers") + _PRIOR_READERS)).alias("unit"),
    )
    pair_scores_df = (
        together.filter("low < high")
        .selectExpr("stack(2, low, high, high, low) AS (own, columnid)", "sets")
        .join(weights_df, "own")
        .selectExpr("own", "columnid", "sets * unit AS evidence")
    )
    related_df = read_topics_df.join(snapshot(pair_scores_df), "own").select(
        "taste", "topics", "columnid", "evidence"
    )
    most_popular_df = (
        topic_sets_df.withColumn(
            "rank", F.explode(F.sequence(F.lit(1), F.size("topics") + count))
        )
        .join(popularity_df, "rank")
        .select("taste", "topics", "columnid", F.lit(0.0))
    )
    prior_weights_df = (
        read_topics_df.join(weights_df, "own")
        .groupBy("taste")
        .agg(F.sum("unit").alias("units"))
    )
    score = F.col("evidence") + _PRIOR_READERS * F.col("units") * F.col("share")
    return (
        related_df.union(most_popular_df)
        .filter(~F.array_contains("topics", F.col("columnid")))
        .groupBy("taste", "columnid")
        .agg(F.sum("evidence").alias("evidence"))
        .join(popularity_df, "columnid")
        .join(prior_weights_df, "taste")
        # Cast to float so that nondeterministic rounding in sums of doubles does not break ties.
        .select("taste", "columnid", score.cast("float").alias("score"))
    )
