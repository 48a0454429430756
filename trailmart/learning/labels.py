"""Label prediction for user agents and pages that the lookup files do not cover."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.operators.requests import page_requests
from trailmart.operators.topics import with_topic
from trailmart.plans.combine import union_all
from trailmart.plans.snapshots import snapshot

# A labeled text is held out if its length is a multiple of this value.
_HOLDOUT_MODULUS = 5
# Number of hashed word features. Bounds the model size regardless of the input vocabulary.
HASH_WIDTH = 1 << 15
# Additive smoothing: the total pseudocount per label, spread evenly over all features.
_UNSEEN_WORDS = 400


def learn_device_class(
    requests_df: DataFrame, agents_df: DataFrame, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Train a device classifier on the words of known user agents and label the unknown ones.

    Returns `useragent`, `split`, `device` and `predicted`. `split` is `test` for held-out known
    agents and `unknown` otherwise. Only `test` rows have a `device`.
    """
    known_agents_df = agents_df.withColumnRenamed("agent", "useragent")
    all_agents_df = (
        union_all([known_agents_df, _distinct(requests_df, "useragent")])
        .filter(F.col("useragent") != "")
        .groupBy("useragent")
        .agg(F.max("device").alias("device"))
    )
    return _classify_with_naive_bayes(
        all_agents_df, "useragent", "device", F.col("useragent"), hash_width
    )


def learn_page_topics(
    requests_df: DataFrame, rules: DataFrame, hash_width: int = HASH_WIDTH
) -> DataFrame:
    """Train a topic classifier on the pages that match `rules` and label the unmatched ones.

    Returns `page`, `split`, `topic` and `predicted`, as in `learn_device_class`. Features come only
    from the last path segment, because the rules match on directories, which would leak the label.
    """
    pages_df = with_topic(_distinct(page_requests(requests_df), "page"), rules, "page")
    return _classify_with_naive_bayes(
        pages_df, "page", "topic", F.substring_index("page", "/", -1), hash_width
    )


def _distinct(df: DataFrame, col_name: str) -> DataFrame:
    return df.select(col_name).distinct()


def _classify_with_naive_bayes(
    df: DataFrame, key_col: str, label_col: str, text_expr: Column, hash_width: int
) -> DataFrame:
    """Train naive Bayes on the words in `text_expr` and predict labels for non-training rows."""
    split = (
        F.when(F.col(label_col).isNull(), "unknown")
        .when(F.length(key_col) % _HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    words = F.regexp_extract_all(F.lower(text_expr), F.lit(r"\p{L}+"), 0)
    tokenized_df = snapshot(df.withColumn("split", split)).withColumn("words", words)
    train_df = tokenized_df.filter("split = 'train'")
    inference_df = tokenized_df.filter("split != 'train'")
    if train_df.isEmpty():
        return inference_df.select(
            key_col, "split", label_col, F.lit(None).cast("string").alias("predicted")
        )

    stages = [
        StringIndexer(inputCol=label_col, outputCol="label"),
        HashingTF(inputCol="words", outputCol="features", numFeatures=hash_width),
        NaiveBayes(smoothing=_UNSEEN_WORDS / hash_width),
    ]
    model = Pipeline(stages=stages).fit(train_df)
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted",
        labels=model.stages[0].labelsArray[0],
    )
    return label_decoder.transform(model.transform(inference_df)).select(
        key_col, "split", label_col, "predicted"
    )
