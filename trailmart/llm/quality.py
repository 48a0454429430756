"""Quality filtering with two fixed rules and an isolation forest over rule statistics.

The forest needs no per-statistic thresholds. Labels determine the feature weights and the anomaly
score threshold.
"""

import string
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmart.llm.arrays import mix64, run_starts
from trailmart.llm.isolation_forest import IsolationForest
from trailmart.llm.texts import Columns, Texts, Words, with_computed_columns
from trailmart.plans.ordered import sample_by_hash

_CHARACTER_CLASSES = {
    "n_symbols": b"#*$%&|<>",
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_punctuation": string.punctuation.encode(),
}
STATISTIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    *_CHARACTER_CLASSES,
)

# The forest's features, as (numerator, denominator) pairs. None of them grows with text length.
_RATIOS = (
    ("word_chars", "n_words"),
    ("n_dup_lines", "n_lines"),
    ("n_repeat_words", "n_words"),
    *[(name, "word_chars") for name in _CHARACTER_CLASSES],
)
_REPEAT_NGRAM_SIZE = 3
_MIN_RELEVANCE = 0.05
_SCORE_DECIMALS = 4


@dataclass(frozen=True)
class QualityModel:
    """The fixed rule thresholds, the fitted forest, and the maximum accepted anomaly score."""

    min_words: int
    max_repeat_percent: int
    forest: IsolationForest
    max_anomaly: float = 1.0


def with_rule_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts named in `STATISTIC_COLUMNS`. All are 0 for a null or empty `text`.

    Words are split on ASCII whitespace, and `word_chars` counts their code points. Only non-blank
    lines are counted, and a line is a duplicate if it equals an earlier one. `n_repeat_words`
    counts the words covered by trigrams that occur more than once in the text.
    """
    schema = ", ".join(f"{name} BIGINT" for name in STATISTIC_COLUMNS)
    return with_computed_columns(docs, "text", _compute_statistics, schema)


def fit_quality(
    statistics_df: DataFrame,
    labels_df: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    n_trees: int = 200,
    tree_rows: int = 256,
    seed: int = 1,
) -> QualityModel:
    """Fit the forest on rule statistics and tune its threshold on `labels_df.quality`.

    As in the standard algorithm, each tree is fitted on `tree_rows` documents, sampled from those
    that pass the fixed rules. Splits favor the features in which the sample's bad documents are
    outliers. The threshold minimizes errors on all passing documents labelled 0 (bad) or 1 (good).
    Other labels are ignored, a document with both is bad, and with no bad documents the forest
    rejects nothing. `statistics_df` is read several times, so it is best materialized first.
    """
    valid_labels_df = (
        labels_df.filter("CAST(quality AS INT) IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min(F.col("quality").cast("int")).alias("quality"))
    )
    passing_df = statistics_df.filter(~_violates_rules(min_words, max_repeat_percent))
    passing_df = passing_df.select("doc_id", *STATISTIC_COLUMNS).join(
        valid_labels_df, "doc_id", "left"
    )
    sample = (
        sample_by_hash(
            passing_df, n_trees * tree_rows, "doc_id", *STATISTIC_COLUMNS, F.lit(seed)
        )
        .select(
            _ratio_features().alias("ratios"),
            F.col("quality").eqNullSafe(0).alias("bad"),
        )
        .toArrow()
    )
    features = _as_matrix(sample["ratios"].combine_chunks())
    weights = _compute_feature_relevance(features, sample["bad"].to_numpy())
    forest = IsolationForest(features, weights, n_trees, tree_rows, seed)
    model = QualityModel(min_words, max_repeat_percent, forest)
    histogram_df = (
        with_quality(passing_df.filter("quality IS NOT NULL"), model)
        .groupBy("anomaly")
        .agg(F.sum(2 * F.col("quality") - 1).alias("more_good"))
    )
    return replace(
        model, max_anomaly=_find_best_threshold(sorted(histogram_df.collect()))
    )


def with_quality(statistics_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add `base_failed` for the fixed rules, the forest's `anomaly` score, and the `kept` flag."""
    forest = model.forest

    def score_batch(ratios: pa.Array) -> Columns:
        return {"anomaly": forest.anomaly(_as_matrix(ratios)).round(_SCORE_DECIMALS)}

    return (
        with_computed_columns(
            statistics_df, _ratio_features(), score_batch, "anomaly DOUBLE"
        )
        .withColumn(
            "base_failed", _violates_rules(model.min_words, model.max_repeat_percent)
        )
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("anomaly") <= model.max_anomaly)
        )
    )


def _violates_rules(min_words: int, max_repeat_percent: int) -> Column:
    n_words = F.col("n_words")
    return (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )


def _ratio_features() -> Column:
    return F.array(
        *[
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in _RATIOS
        ]
    )


def _as_matrix(ratios: pa.Array) -> np.ndarray:
    return ratios.flatten().to_numpy().reshape(-1, len(_RATIOS))


def _compute_feature_relevance(features: np.ndarray, is_bad: np.ndarray) -> np.ndarray:
    """Weight each feature by the fraction of bad rows outside the central 95% range of the rest."""
    if is_bad.all() or not is_bad.any():
        return np.ones(features.shape[1])
    low, high = np.quantile(features[~is_bad], [0.025, 0.975], axis=0)
    return ((features[is_bad] < low) | (features[is_bad] > high)).mean(
        axis=0
    ) + _MIN_RELEVANCE


def _find_best_threshold(histogram: list[tuple[float, int]]) -> float:
    """Return the threshold that maximizes good minus bad documents kept, the highest on a tie."""
    scores = [0.0, *(score for score, _ in histogram)]
    gains = np.cumsum([0, *(net_good for _, net_good in histogram)])
    best_index = np.flatnonzero(gains == gains.max())[-1]
    return (
        1.0
        if best_index == len(histogram)
        else (scores[best_index] + scores[best_index + 1]) / 2
    )


def _compute_statistics(batch: pa.Array) -> Columns:
    texts = Texts(batch)
    words = texts.words()
    word_bytes = np.bincount(
        words.owners, words.ends - words.starts, len(texts)
    ).astype(np.int64)
    n_lines, n_distinct_lines = _count_lines(texts, words)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - texts.count(texts.data & 0xC0 == 0x80),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": words.count(_repeated_word_mask(words)),
        **{
            name: texts.count(texts.among(chars))
            for name, chars in _CHARACTER_CLASSES.items()
        },
    }


def _count_lines(texts: Texts, words: Words) -> tuple[np.ndarray, np.ndarray]:
    ends = np.flatnonzero(texts.data == ord("\n"))
    has_words = np.diff(np.searchsorted(words.starts, ends), prepend=0) > 0
    starts = np.append(0, ends[:-1] + 1)[has_words]
    ends = ends[has_words]
    doc_indices = texts.owners(starts)
    hashes = texts.hashes(starts, ends)
    is_distinct = run_starts(doc_indices, hashes[np.lexsort([hashes, doc_indices])])
    return tuple(
        np.bincount(indices, minlength=len(texts))
        for indices in (doc_indices, doc_indices[is_distinct])
    )


def _repeated_word_mask(words: Words) -> np.ndarray:
    ngram_starts, hashes = words.shingles(_REPEAT_NGRAM_SIZE)
    doc_salted_hashes = hashes + mix64(words.owners[ngram_starts])
    _, inverse, counts = np.unique(
        doc_salted_hashes, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(words.hashes), bool)
    is_repeated[
        ngram_starts[counts[inverse] > 1, None] + np.arange(_REPEAT_NGRAM_SIZE)
    ] = True
    return is_repeated
