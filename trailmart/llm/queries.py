"""Corpus queries over a dataset folder with `documents`, `labels` and `benchmark` tables.

Each query returns one row per document. Long outputs, such as texts and token ids, are returned as
SHA-256 digests, so that two runs over a corpus can be compared cheaply.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import (
    bpe,
    decontamination,
    jaccard,
    passages,
    quality,
    suffix_dedup,
    toxicity,
)
from trailmart.llm.license_templates import ALL_RIGHTS_RESERVED
from trailmart.llm.licenses import with_licenses
from trailmart.llm.secrets import SECRET_PATTERNS, with_secrets
from trailmart.plans.snapshots import snapshot
from trailmart.sources.dataset import get_table_path

WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def read(spark: SparkSession, folder: str, table_name: str = "documents") -> DataFrame:
    """Read a Parquet table from the dataset folder."""
    return spark.read.parquet(get_table_path(folder, table_name))


def load_word_vocabulary(tokenizer_folder: str | None = None) -> bpe.Vocabulary:
    """Load the end-of-word BPE vocabulary from a folder, defaulting to `$TOKENIZER_DIR`."""
    return bpe.Vocabulary(
        Path(tokenizer_folder or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )


def held_out() -> Column:
    """Return whether a document is in the 20% holdout set used to evaluate the toxicity model."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the dataset's labels, excluding the holdout set."""
    return toxicity.fit_toxicity(
        docs, read(docs.sparkSession, folder, "labels").filter(~held_out())
    )


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as `kind:start:end`, with counts and a digest of regex matches."""
    kinds = [rule.kind for rule in SECRET_PATTERNS]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(parts, ",")

    return with_secrets(read(spark, folder), whole_matches=True).select(
        "doc_id",
        *[_array_size(filter_by_kind(kind), f"n_{kind}") for kind in kinds],
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Find the passages of at least 50 words that each document duplicates from an earlier one."""
    return passages.remove_repeated_passages(read(spark, folder)).select(
        "doc_id",
        "n_words",
        "n_removed_words",
        _array_size("passages", "n_passages"),
        F.sort_array(F.array_distinct("passages.source_id")).alias("source_ids"),
        "passages",
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def encode_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    vocabulary = load_word_vocabulary()
    encoded_df = bpe.with_token_ids(read(spark, folder), vocabulary).select(
        "doc_id", "token_ids"
    )
    serialized_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return bpe.with_decoded_text(encoded_df, vocabulary).select(
        "doc_id",
        _array_size("token_ids", "n_tokens"),
        F.sha2(serialized_ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's license statements and the first license it names.

    "All rights reserved" often precedes a license, so it is used only as a fallback.
    """
    named_licenses = F.filter(
        "licenses", lambda match: match.license != ALL_RIGHTS_RESERVED
    )
    return with_licenses(read(spark, folder)).select(
        "doc_id",
        _array_size("licenses", "n_licenses"),
        F.coalesce(F.get(named_licenses, 0), F.get("licenses", 0)).license.alias(
            "license"
        ),
        "licenses",
    )


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and holdout flag."""
    docs = read(spark, folder).select("doc_id", "text")
    return toxicity.with_toxicity(docs, train_toxicity_model(docs, folder)).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's statistics and whether it passes the rules and the isolation forest."""
    annotated_df = quality.with_rule_statistics(read(spark, folder))
    statistics_df = snapshot(annotated_df.select("doc_id", *quality.STATISTIC_COLUMNS))
    model = quality.fit_quality(statistics_df, read(spark, folder, "labels"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return quality.with_quality(statistics_df, model).select(
        "doc_id", *count_columns, "base_failed", "kept", "anomaly"
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings that occur in an earlier one."""
    return suffix_dedup.remove_repeated_bytes(read(spark, folder)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        _array_size("removed", "n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs = read(spark, folder)
    matches_df = (
        decontamination.find_contamination(docs, read(spark, folder, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.collect_list("item_id").alias("item_ids"),
            F.max("similarity").alias("similarity"),
        )
    )
    item_ids = F.sort_array(F.coalesce("item_ids", F.array()))
    return (
        docs.select("doc_id")
        .join(matches_df, "doc_id", "left")
        .select(
            "doc_id",
            F.col("item_ids").isNotNull().alias("contaminated"),
            _array_size(item_ids, "n_items"),
            item_ids.alias("item_ids"),
            F.coalesce("similarity", F.lit(0.0)).alias("similarity"),
        )
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose four-word shingle sets have a Jaccard similarity of at least 0.85."""
    return jaccard.jaccard_join(read(spark, folder), shingle_words=4, threshold=0.85)


def _array_size(column: Column | str, alias: str) -> Column:
    return F.size(column).cast("long").alias(alias)
