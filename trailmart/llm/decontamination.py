"""Detect benchmark items in documents, so that a model is not evaluated on its training data.

1. Compute a SimHash fingerprint for every shingle-sized window of each document. For each item,
   fingerprint its highest-weighted shingles until the rest cannot reach the similarity threshold.
   Any document that contains enough of an item therefore shares at least one window with it.
2. Split the fingerprints into four blocks. Two fingerprints within Hamming distance `radius` differ
   in at most `radius // 4` bits of some block, so an equi-join against an index of the items'
   blocks, with up to that many bits flipped, finds every such pair.
3. Verify each candidate by comparing the item's word shingles with the document's around the hit.

Everything runs in Spark SQL. Words are lowercased sequences of letters and digits.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched, combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmart.functions.columns import once
from trailmart.llm.blocks import select_texts_with_id
from trailmart.plans.snapshots import self_contained, snapshot

_BLOCKS, _BLOCK_BITS = 4, 16
# Round weight fractions so that floating-point error cannot drop a score exactly at the threshold.
_DIGITS = 12


@self_contained
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    radius: int = 7,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return `doc_id`, `item_id`, `similarity` and `first_word` for each item found in a document.

    `benchmark` must have `item_id` and `text` columns. Similarity is the weighted fraction of the
    item's shingles found in a single document span, which starts near `first_word` and is up to 1.5
    times the item's length. Shingles that occur in many items are down-weighted, so a shared
    instruction contributes little.

    Every item that reaches `min_similarity` is found, regardless of case, punctuation and edits;
    `radius` only controls how many extra candidates are scored. An item shorter than a shingle is
    treated as one shingle. Items with no id or no words are ignored, and each distinct text of a
    duplicate `item_id` is searched. The index is broadcast if it has at most `max_broadcast_rows`
    rows; otherwise Spark chooses the join strategy.
    """
    items = snapshot(_weighted_items(benchmark, shingle_words))
    add_fingerprints = partial(simhash_windows, max_width=shingle_words, ordered=True)
    item_windows = snapshot(add_fingerprints(_item_windows(items, min_similarity)))
    counts_by_width = dict(item_windows.groupBy("width").count().collect())
    n_index_rows = (
        sum(counts_by_width.values()) * _BLOCKS * len(_bit_flip_masks(radius))
    )

    texts = select_texts_with_id(docs)
    hits = join_within_hamming_radius(
        add_fingerprints(_document_windows(texts, sorted(counts_by_width))),
        item_windows.drop("start"),
        radius,
        broadcast=n_index_rows <= max_broadcast_rows,
    )
    # Bucket nearby hits into one candidate region that starts at least `reach` words before each.
    region_sql = (
        "struct(item, reach, greatest(start - start % reach - reach, 0) AS skipped)"
    )
    regions = snapshot(
        hits.groupBy("doc_id").agg(F.expr(f"collect_set({region_sql}) AS places"))
    )
    scored = _score_candidates(texts, regions, items)
    return (
        scored.filter(F.col("similarity") >= min_similarity)
        .groupBy("doc_id", "item_id")
        .agg(
            F.expr(
                "max(struct(similarity, -greatest(first_word, 0) AS earliness)) AS best"
            )
        )
        .selectExpr(
            "doc_id", "item_id", "best.similarity", "-best.earliness AS first_word"
        )
    )


def simhash_windows(
    windows: DataFrame, *, max_width: int = 63, ordered: bool = False
) -> DataFrame:
    """Replace `hashes` with `fingerprint`, the SimHash of the `width` hashes starting at `start`.

    Each fingerprint bit is the majority vote of that bit across the word hashes. All 64 bits are
    counted in parallel by a bit-sliced adder tree that stores each binary digit of the counts in
    one long. Windows are padded to one less than a power of two with pairs of cancelling votes, so
    the most significant digit is the majority. If `ordered`, a word's vote also depends on its
    position in the window.
    """
    keep_cols = [name for name in windows.columns if name != "hashes"]
    df = windows.select(
        *keep_cols, F.slice("hashes", F.col("start") + 1, "width").alias("_votes")
    )

    def get_vote(pos: int) -> Column:
        vote = (
            F.xxhash64(F.get("_votes", pos), F.lit(pos))
            if ordered
            else F.get("_votes", pos)
        )
        return F.when(F.size("_votes") > pos, vote).otherwise(-(pos % 2))

    votes = [get_vote(pos) for pos in range(2 ** max_width.bit_length() - 1)]
    counts = [[votes.pop()] for _ in range(len(votes) // 2 + 1)]
    while len(counts) > 1:
        counts = [
            _add_with_carry(left, right, votes.pop())
            for left, right in batched(counts, 2)
        ]
        if len(counts[0]) > 2:
            # Project the digits as named columns to avoid exponential growth of the expressions.
            names = [
                [f"_{n}_{d}" for d in range(len(count))]
                for n, count in enumerate(counts)
            ]
            df = df.withColumns(dict(zip(sum(names, []), sum(counts, []), strict=True)))
            counts = [[F.col(name) for name in count] for count in names]
    return df.select(*keep_cols, counts[0][-1].alias("fingerprint"))


def join_within_hamming_radius(
    probes: DataFrame, targets: DataFrame, radius: int, *, broadcast: bool = False
) -> DataFrame:
    """Join rows of equal `width` whose `fingerprint` values differ in at most `radius` bits.

    Pairs are not deduplicated: each appears once per matching block.
    """
    flip_masks = F.explode(F.lit(_bit_flip_masks(radius)))
    index = (
        _explode_fingerprint_blocks(targets)
        .withColumn("_flip", flip_masks)
        .withColumn("_block", F.col("_block").bitwiseXOR(F.col("_flip")))
        .withColumnRenamed("fingerprint", "_target")
        .drop("_flip")
    )
    return (
        _explode_fingerprint_blocks(probes)
        .join(F.broadcast(index) if broadcast else index, "_block")
        .filter(F.expr("bit_count(fingerprint ^ _target)") <= radius)
        .drop("_block", "_target")
    )


def _explode_fingerprint_blocks(df: DataFrame) -> DataFrame:
    """Return one row per block. The `_block` join key packs the width, block index and bits."""
    keep_cols = [name for name in df.columns if name != "width"]

    def build_block(idx: int) -> Column:
        bits = F.shiftright("fingerprint", idx * _BLOCK_BITS).bitwiseAND(
            2**_BLOCK_BITS - 1
        )
        key_prefix = F.shiftleft(F.col("width") * _BLOCKS + idx, _BLOCK_BITS)
        return F.struct(*keep_cols, bits.bitwiseOR(key_prefix).alias("_block"))

    return df.select(F.inline(F.array(*map(build_block, range(_BLOCKS)))))


def _bit_flip_masks(radius: int) -> list[int]:
    return [
        sum(1 << bit for bit in bits)
        for count in range(radius // _BLOCKS + 1)
        for bits in combinations(range(_BLOCK_BITS), count)
    ]


def _add_with_carry(
    left: Sequence[Column], right: Sequence[Column], carry: Column
) -> list[Column]:
    """Add two counts and a carry bit, returning binary digits with the least significant first."""
    digits = []
    for left_digit, right_digit in zip(left, right, strict=True):
        half_sum = left_digit.bitwiseXOR(right_digit)
        digits.append(half_sum.bitwiseXOR(carry))
        carry = left_digit.bitwiseAND(right_digit).bitwiseOR(half_sum.bitwiseAND(carry))
    return [*digits, carry]


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles() -> Column:
    """Return all `width`-word shingles of `words`, which must have at least `width` elements."""
    starts = F.sequence(F.lit(1), F.size("words") - F.col("width") + 1)
    return F.transform(
        starts, lambda start: F.array_join(F.slice("words", start, "width"), " ")
    )


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return one row per item and distinct text, with weighted shingles and span length `reach`."""
    n_words = F.size("words")
    items = (
        benchmark.select("item_id", _words().alias("words"))
        .filter(F.col("item_id").isNotNull() & (n_words > 0))
        .distinct()
        .withColumn("item", F.xxhash64("item_id", "words"))
        .withColumn("width", F.least(n_words, F.lit(shingle_words)))
    )
    shingles = (
        items.select("item", F.posexplode(_shingles()).alias("start", "shingle"))
        .groupBy("item", "shingle")
        .agg(F.min("start").alias("start"))
    )
    idf = F.log1p(items.count() / F.count("*"))
    weights = (
        shingles.join(
            snapshot(shingles.groupBy("shingle").agg(idf.alias("weight"))), "shingle"
        )
        .groupBy("item")
        .agg(
            F.sort_array(F.collect_list(F.struct("shingle", "weight", "start"))).alias(
                "weights"
            )
        )
    )
    return items.join(weights, "item").select(
        "item",
        "item_id",
        "weights",
        "width",
        F.aggregate("weights", F.lit(0.0), lambda acc, x: acc + x.weight).alias(
            "total"
        ),
        (n_words + 2 * (n_words / 4).cast("int")).alias("reach"),
        _hashes(F.col("words")).alias("hashes"),
    )


def _item_windows(items: DataFrame, min_similarity: float) -> DataFrame:
    """Select each item's highest-weighted shingles until the rest cannot reach `min_similarity`."""
    weight_window = Window.partitionBy("item").orderBy("weight", "shingle")
    cumulative_share = F.round(
        F.sum("weight").over(weight_window) / F.col("total"), _DIGITS
    )
    starts = (
        items.select("item", "total", F.inline("weights"))
        .select("item", "start", cumulative_share.alias("share"))
        .filter(F.col("share") >= min_similarity - 10**-_DIGITS)
    )
    return items.join(starts, "item").select(
        "item", "reach", "hashes", "width", "start"
    )


def _document_windows(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    last_start = F.size("hashes") - F.col("width")
    starts = F.when(last_start >= 0, F.sequence(F.lit(0), last_start))
    return (
        texts.select("doc_id", _hashes(_words()).alias("hashes"))
        .withColumn("width", F.explode(F.lit(list(widths)).cast("ARRAY<INT>")))
        .select("doc_id", "hashes", "width", F.explode(starts).alias("start"))
    )


def _score_candidates(
    texts: DataFrame, regions: DataFrame, items: DataFrame
) -> DataFrame:
    """Score each item against the `reach`-word span starting at each shingle match in a region."""
    region_words = F.slice("words", F.col("skipped") + 1, 3 * F.col("reach"))
    # Tokenize each document once and pass only the words in each candidate region downstream.
    passages = (
        texts.join(regions, "doc_id")
        .groupBy("doc_id")
        .agg(F.max("text").alias("text"), F.first("places").alias("places"))
        .select("doc_id", "places", once(_words()).alias("words"))
        .select("doc_id", "words", F.inline("places"))
        .select("doc_id", "item", "skipped", once(region_words).alias("words"))
    )
    # Map each passage shingle to its 1-based index among the item's shingles, or 0 if absent.
    shingle_ids = F.transform(
        _shingles(), lambda shingle: F.array_position("known", shingle)
    )

    def score_span(shingle_id: Column, pos: Column) -> Column:
        span_ids = F.slice("numbers", pos + 1, F.col("reach") - F.col("width") + 1)
        matched_ids = F.sort_array(F.array_distinct(F.array_remove(span_ids, 0)))
        weight = F.aggregate(
            matched_ids,
            F.lit(0.0),
            lambda acc, idx: acc + F.element_at("weights", idx).weight,
        )
        similarity = F.round(weight / F.col("total"), _DIGITS).alias("similarity")
        first_word = F.col("skipped") + pos - F.element_at("weights", shingle_id).start
        return F.when(
            shingle_id > 0, F.struct(similarity, first_word.alias("first_word"))
        )

    return (
        passages.join(items.drop("hashes"), "item")
        .withColumn("known", once(F.col("weights.shingle")))
        .withColumn("numbers", once(shingle_ids.cast("ARRAY<INT>")))
        .withColumn("found", once(F.array_compact(F.transform("numbers", score_span))))
        .select("doc_id", "item_id", F.inline("found"))
    )
