"""From raw documents to training tokens: filter, deduplicate, decontaminate, redact and encode.

Every stage takes the Spark session, the previous stage's output, and the dataset directory, which
contains `labels` and `benchmark`. All stages but the last preserve their input columns. Null text
is treated as empty and stays null, and every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmart.llm import bpe, queries
from trailmart.llm.decontamination import find_contamination
from trailmart.llm.jaccard import jaccard_join
from trailmart.llm.secrets import redact_spans, with_secrets
from trailmart.llm.toxicity import with_toxicity
from trailmart.plans.snapshots import release, snapshot


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of 0.5 or higher. Without labels, all are kept."""
    scored_df = with_toxicity(
        _pack_documents(docs), queries.train_toxicity_model(docs, sf_dir)
    )
    return scored_df.filter("toxicity < 0.5").select("document.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of exact and near duplicates.

    Documents with no words are not clustered and are kept. Rows with a null ID are dropped. If
    several rows share an ID, only the one whose text sorts last is kept.
    """
    canonical_ids_df = (
        jaccard_join(docs).filter("doc_id = component_id").select("doc_id")
    )
    return (
        _pack_documents(docs)
        .join(canonical_ids_df, "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(
            F.max_by("document", F.coalesce("document.text", F.lit(""))).alias(
                "document"
            )
        )
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Rows with a null ID are kept."""
    contaminated_df = find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return (
        _pack_documents(docs)
        .join(contaminated_df.select("doc_id"), "doc_id", "left_anti")
        .select("document.*")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute `n_chars` for redacted documents."""
    redacted_df = with_secrets(_pack_documents(docs)).withColumn(
        "text", redact_spans(F.col("text"), F.col("secrets"))
    )
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(F.size("secrets") > 0, F.length("text")).otherwise(
            document.n_chars
        )
        document = document.withField("n_chars", n_chars)
    return redacted_df.withColumn("document", document).select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning `doc_id`, `n_tokens`, `token_ids` and `decoded` text."""
    vocabulary = queries.load_word_vocabulary()
    encoded_df = bpe.with_token_ids(docs, vocabulary).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids"
    )
    return bpe.with_decoded_text(encoded_df, vocabulary)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", redact_secrets),
    ("bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing the output of each stage."""
    docs = queries.read(spark, sf_dir)
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_docs = docs
        docs = snapshot(stage(spark, docs, sf_dir))
        if stage_index:
            release(previous_docs)
    return docs


def _pack_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and the full row as a `document` struct.

    Nesting the row avoids name collisions with columns that operators add.
    """
    return docs.select("doc_id", "text", F.struct("*").alias("document"))
