"""Score texts for toxicity with gradient-boosted trees over dense features.

There is no built-in word list. The lexicon is learned from the labelled data, so it covers the same
languages. Examples are split into folds, and each is featurized with a lexicon fitted on the other
folds; otherwise target leakage would make the trees rely too heavily on the lexicon. One fold is
held out from tree training and used to calibrate the scores with isotonic regression.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import mix64, run_starts, to_lists
from trailmart.llm.blocks import select_texts_with_id
from trailmart.llm.texts import (
    Columns,
    Texts,
    make_batch_builder,
    iter_slices,
    with_computed_columns,
)
from trailmart.llm.toxicity_features import (
    Lexicon,
    NormalizedWords,
    extract_toxicity_features,
)
from trailmart.plans.ordered import sample_by_hash
from trailmart.plans.snapshots import release, snapshot

_NUM_FOLDS = 5
_MIN_WEIGHT = 0.2
_TERM_COUNTS_SCHEMA = "term BIGINT, fold INT, toxic INT, documents BIGINT"
_EXAMPLES_SCHEMA = "kin BIGINT, fold INT, toxic INT, features ARRAY<DOUBLE>"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, GBT classifier and calibration model. `trees` is None without training examples."""

    lexicon: Lexicon
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    max_terms: int = 100_000,
    n_trees: int = 20,
    depth: int = 3,
) -> ToxicityModel:
    """Fit a toxicity model on the documents with a `toxic` value of 0 or 1 in `labels`.

    At most `max_examples` labels are used, sampled by a hash of `doc_id`, and the lexicon keeps the
    `max_terms` highest-weighted words and stems. Null labels are ignored, and a document with both
    labels is treated as toxic. Exact duplicates and most near-duplicates are counted once.
    """
    examples = snapshot(_sample_examples(docs, labels, max_examples))
    toxic_rate, n_train = examples.selectExpr(
        "count_if(toxic = 1) / (count(*) + 1)", "count_if(fold > 0)"
    ).first()
    *out_of_fold_lexicons, lexicon = _fit_lexicons(examples, toxic_rate, max_terms)
    features = snapshot(_out_of_fold_features(examples, out_of_fold_lexicons))
    release(examples)

    # The table is bounded, so it fits in one sorted partition, which makes training deterministic.
    dataset = features.coalesce(1).sortWithinPartitions("kin", "toxic")
    dataset = dataset.withColumn("features", array_to_vector("features"))
    model = ToxicityModel(lexicon)
    if n_train:
        gbt_model = GBTClassifier(
            labelCol="toxic",
            maxIter=n_trees,
            maxDepth=depth,
            stepSize=0.2,
            minInstancesPerNode=5,
            maxBins=128,
            seed=1,
        ).fit(dataset.filter("fold > 0"))
        model = ToxicityModel(
            lexicon, gbt_model, _calibrate(gbt_model, dataset.filter("fold = 0"))
        )
    release(features)
    return model


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `toxicity`, the calibrated probability that `text` is toxic.

    Null text is scored as an empty string. A model without training examples scores every row 0.
    """
    if model.trees is None:
        return docs.withColumn("toxicity", F.lit(0.0))
    lexicon = model.lexicon

    def featurize(texts: pa.Array) -> Columns:
        return {"features": _as_lists(extract_toxicity_features(texts, lexicon))}

    nested = docs.select(F.struct("*").alias("document"))
    featurized = with_computed_columns(
        nested, "document.text", featurize, "features ARRAY<DOUBLE>"
    )
    raw_scores = _with_raw_score(
        model.trees, featurized.withColumn("features", array_to_vector("features"))
    )
    scored_doc = F.col("document").withField("toxicity", F.col("calibrated"))
    return (
        model.calibration.transform(raw_scores)
        .withColumn("document", scored_doc)
        .select("document.*")
    )


def _sample_examples(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample labelled examples with `text`, `toxic`, `fold` and the near-duplicate key `kin`."""
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND CAST(toxic AS INT) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
    )
    sampled_labels = sample_by_hash(valid_labels, limit, "doc_id")
    labelled = select_texts_with_id(docs).join(F.broadcast(sampled_labels), "doc_id")
    return (
        with_computed_columns(
            labelled, "text", _compute_near_duplicate_keys, "kin BIGINT"
        )
        .groupBy("kin", "toxic")
        .agg(F.max("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("kin"), F.lit(_NUM_FOLDS)).cast("int"))
        .sortWithinPartitions("fold", "toxic")
    )


def _compute_near_duplicate_keys(texts: pa.Array) -> Columns:
    """Sum two MinHash values of each text's word trigrams. Shorter texts use an exact-match hash."""
    batch = Texts(texts)
    words = batch.words()
    shingle_starts, hashes = words.shingles(3)
    text_starts = np.flatnonzero(run_starts(words.owners[shingle_starts]))
    dedup_keys = batch.hashes(batch.offsets[:-1], batch.offsets[1:])
    min_hashes = np.minimum.reduceat(
        np.column_stack([hashes, mix64(hashes)]), text_starts
    )
    dedup_keys[words.owners[shingle_starts[text_starts]]] = min_hashes.sum(axis=1)
    return {"kin": dedup_keys.view(np.int64)}


def _fit_lexicons(
    examples: DataFrame, toxic_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""
    make_counts = make_batch_builder(_TERM_COUNTS_SCHEMA)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            make_counts(_count_terms(batch))
            for batch in _split_by_fold_and_label(batches)
        )

    def out_of_fold_weight(fold: int) -> Column:
        doc_count = F.when(F.col("fold") != fold, F.col("documents"))
        lower_bound = _wilson_lower_bound(
            F.sum(doc_count * F.col("toxic")), F.sum(doc_count)
        )
        return F.coalesce((lower_bound - toxic_rate) / (1 - toxic_rate), F.lit(0.0))

    top_terms = (
        examples.mapInArrow(count_terms, _TERM_COUNTS_SCHEMA)
        .groupBy("term")
        .agg(F.array(*map(out_of_fold_weight, range(_NUM_FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") >= _MIN_WEIGHT)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    terms = top_terms["term"].to_numpy().view(np.uint64)
    weight_matrix = (
        top_terms["weights"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FOLDS + 1)
    )
    return [
        Lexicon(terms[weights >= _MIN_WEIGHT], weights[weights >= _MIN_WEIGHT])
        for weights in weight_matrix.T
    ]


def _wilson_lower_bound(successes: Column, trials: Column, z: float = 2.0) -> Column:
    margin = z * F.sqrt(successes * (trials - successes) / trials + z * z / 4)
    return (successes + z * z / 2 - margin) / (trials + z * z)


def _split_by_fold_and_label(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices in which all rows share the same fold and label."""
    for batch in batches:
        starts = np.flatnonzero(
            run_starts(batch["fold"].to_numpy(), batch["toxic"].to_numpy())
        )
        for start, size in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            group = batch.slice(start, size)
            yield from (group[row_slice] for row_slice in iter_slices(group["text"]))


def _count_terms(examples: pa.RecordBatch) -> Columns:
    normalized = NormalizedWords(examples["text"])
    positions, terms = map(np.concatenate, zip(*normalized.terms(), strict=True))
    _, first_per_text = np.unique(
        terms + mix64(normalized.words.owners[positions]), return_index=True
    )
    terms, doc_counts = np.unique(terms[first_per_text], return_counts=True)
    constants = {
        name: pa.repeat(examples[name][0], len(terms)) for name in ("fold", "toxic")
    }
    return {"term": terms.view(np.int64), "documents": doc_counts, **constants}


def _out_of_fold_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    make_examples = make_batch_builder(_EXAMPLES_SCHEMA)

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _split_by_fold_and_label(batches):
            features = extract_toxicity_features(
                batch["text"], out_of_fold_lexicons[batch["fold"][0].as_py()]
            )
            passthrough = {name: batch[name] for name in ("kin", "fold", "toxic")}
            yield make_examples({"features": _as_lists(features), **passthrough})

    return examples.mapInArrow(featurize, _EXAMPLES_SCHEMA)


def _calibrate(
    gbt_model: GBTClassificationModel, holdout: DataFrame
) -> IsotonicRegressionModel:
    """Fit an isotonic regression from raw scores to probabilities.

    Anchor points at (0, 0) and (1, 1) keep the fit defined even with few or no holdout rows.
    """
    anchors = holdout.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id)", "int(id)"
    )
    raw_scores = (
        _with_raw_score(gbt_model, holdout).select("vote", "toxic").union(anchors)
    )
    return IsotonicRegression(
        featuresCol="vote", labelCol="toxic", predictionCol="calibrated"
    ).fit(raw_scores)


def _with_raw_score(gbt_model: GBTClassificationModel, df: DataFrame) -> DataFrame:
    return gbt_model.transform(df).withColumn("vote", vector_to_array("probability")[1])


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))
