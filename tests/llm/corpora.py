"""Builders for small synthetic test corpora."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession

from tests.datasets import write_table
from trailmart.sources.layouts import TableLayout

_DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu zé çi ün or an".split()

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n",
    "one",
    "Two words",
    "\x00\x00 nul \x00",
    "ÀÉÎ İstanbul ΟΔΟΣ ǅ e\u0301 \xa0\u2028\u3000 漢字かな 😀👍🏽 \ufeff end",
    "a" * 300,
    "ab " * 200,
    "line\nline\r\nline\n\n \nline",
)


def words(rng: random.Random, num_words: int) -> list[str]:
    """Generate random synthetic words with few duplicates."""
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate a string of space-separated synthetic words."""
    return " ".join(words(rng, num_words))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    """Apply random word substitutions, deletions and insertions to the text."""
    edited_words = text.split(" ")
    for _ in range(num_edits):
        position = rng.randrange(len(edited_words))
        num_deleted, num_inserted = rng.choice([(1, 1), (1, 0), (0, 1)])
        edited_words[position : position + num_deleted] = words(rng, num_inserted)
    return " ".join(edited_words)


def create_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id BIGINT, text STRING")


def collect_by_doc_id(df: DataFrame) -> Sequence[Row]:
    """Collect the rows, sorted by `doc_id`."""
    return sorted(df.collect(), key=lambda row: row.doc_id)


def write_corpus(
    dataset_dir: Path,
    texts: Sequence[str | None],
    labels: Sequence[tuple] = (),
    items: Sequence[str] = (),
) -> str:
    """Write a dataset of numbered texts, (doc_id, quality, toxic) labels and benchmark items."""
    docs = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    tables = {
        "documents": (_DOCUMENT_SCHEMA, docs),
        "labels": ("doc_id BIGINT, quality INT, toxic INT", labels),
        "benchmark": ("item_id BIGINT, text STRING", enumerate(items)),
    }
    for name, (schema, rows) in tables.items():
        layout = TableLayout(schema)
        records = [dict(zip(layout.columns, row, strict=True)) for row in rows]
        write_table(dataset_dir / f"{name}.parquet", layout, records)
    return str(dataset_dir)
