"""Detect benchmark items in training documents, including edited or reworded copies.

Seeds are an item's rare n-grams: those that are unlikely to occur by chance, given the corpus
frequencies of their words. The n-gram's own frequency is unsuitable, since the most widely leaked
items would look the most common. An n-gram may skip a word before its last one, so that a copy
retains seeds even if every third word is substituted, deleted or inserted. Passages around
candidate seeds are joined to the items on the seed, and each pair is scored by word-level
Smith-Waterman alignment. Items with the same word sequence are deduplicated and aligned once.

An item's template is the words it shares with many other items, such as an instruction, a reading
passage, or everything except a name. Each template is aligned once for all of its items, and only
the items that it sufficiently covers are scored. Boilerplate therefore costs one alignment instead
of one per item.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbline.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    to_binary,
)
from kerbline.llm.runtime import map_text_batches, materialise, join_lookup
from kerbline.llm.sieve import BloomFilter
from kerbline.llm.words import WordSpans
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.reuse import set_aside

MATCH, MISMATCH, GAP = 2, -1, -1

# Gap penalties cancel the entire score once an alignment spans this multiple of the item's length.
_MAX_SPAN_FACTOR = 1 + MATCH // -GAP
# Minimum denominator for word frequencies; otherwise every word in a tiny corpus looks frequent.
_MIN_TOTAL_WORDS = 2**16
_HASH_BYTES = 8
_ALIGNMENT_COLUMNS = ("score", "similarity", "word_start", "word_end")


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds for selecting seed n-grams and accepting alignments as matches.

    A seed has ``seed_words`` words and may skip up to ``skipped_words`` before its last word. It
    has a probability of at most ``2 ** -rare_bits``, or is the rarest n-gram starting in its window
    of ``seed_spacing`` words of the item. If an item is so short that one edit could break all of
    those, all of its n-grams are seeds.

    A match must reach the fraction ``share`` of the item's maximum score, and at least the score
    of ``short_words`` matching words (or of the whole item, if shorter). The score of
    ``long_words`` matching words is always sufficient. So is the score of the item with one word
    substituted, if it has at least ``editable_words`` words.

    N-grams that occur in more than ``template_items`` distinct items form templates. A passage
    with only template seeds can match if the aligned template words cover more than
    ``template_share`` of the item, and is treated as boilerplate otherwise.
    """

    seed_words: int = 3
    rare_bits: float = 24.0
    template_items: int = 16
    seed_spacing: int = 2
    share: float = 0.4
    short_words: int = 7
    long_words: int = 13
    skipped_words: int = 1
    template_share: float = 0.5
    editable_words: int = 5

    def needed_score(self, item_length: Column) -> Column:
        min_words = F.greatest(item_length * self.share, F.lit(self.short_words))
        edit_cap = F.when(
            item_length >= self.editable_words, MATCH * (item_length - 1) + MISMATCH
        )
        return F.least(
            MATCH * F.least(min_words, F.lit(self.long_words), item_length), edit_cap
        )

    def beyond_boilerplate(
        self, template_length: Column, item_length: Column
    ) -> Column:
        return template_length > item_length * self.template_share


class Alignment(NamedTuple):
    """An alignment score and the half-open range of aligned words in the passage."""

    score: int
    start: int
    end: int


def align(item: np.ndarray, passage: np.ndarray) -> Alignment:
    """Compute the best local alignment of two word sequences, one matrix row at a time.

    Each cell packs its score in the high 32 bits and its alignment start in the low 32 bits, so no
    traceback is needed. Gaps along a row are computed with a running maximum.
    """
    scale = 1 << 32
    starts = np.arange(len(passage) + 1)
    gaps = starts * (GAP * scale)
    row = starts
    best = 0
    end = 0
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * scale, MISMATCH * scale)
        row = np.maximum(row + GAP * scale, starts)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row - gaps) + gaps
        max_index = int(row.argmax())
        if row[max_index] // scale > best // scale:
            best, end = int(row[max_index]), max_index
    return Alignment(best // scale, best % scale, end)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) found in it.

    The columns are ``doc_id``, ``text_key`` (a hash of the text), ``item_id``, the alignment's
    ``score``, its ``similarity`` (1 for an exact match), and its ``word_start`` and ``word_end``.
    Words are case-insensitive runs of letters and digits, or single characters in scripts without
    spaces. Texts may be of any length. Null and empty texts, and items shorter than a seed, never
    match. Duplicate rows count once, null ids are preserved, and other columns are ignored.
    Either table may be empty, or too large to fit in memory.
    """
    items = materialise(_prepare_benchmark_items(benchmark, settings), "items")
    matches = _find_item_matches(docs, items, settings).drop("item_id")
    leaks = matches.join(
        broadcast_if_small(items.select("item_no", "item_id")), "item_no"
    )
    return leaks.select("doc_id", "text_key", "item_id", *_ALIGNMENT_COLUMNS)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Add ``contaminated``, ``n_items`` and the best match's columns to every row.

    The match columns are as in ``find_leaks``, and null for clean documents. Ties are broken by
    the smallest ``item_id``. Existing columns with the same names are replaced.
    """
    sort_key = F.struct(-F.col("similarity"), -F.col("score"), "item_id")
    best = F.min_by(F.struct("item_id", *_ALIGNMENT_COLUMNS), sort_key).alias("top")
    matches = _find_item_matches(
        docs, _prepare_benchmark_items(benchmark, settings), settings
    )
    stats = matches.groupBy("doc_id", "text_key").agg(
        F.sum("n_items").alias("n_items"), best
    )
    stats = broadcast_if_small(stats.select("doc_id", "text_key", "n_items", "top.*"))
    joined = join_lookup(
        docs, stats, {"doc_id": F.col("doc_id"), "text_key": F.xxhash64("text")}
    )
    n_items = F.coalesce("n_items", F.lit(0))
    return joined.withColumns({"n_items": n_items, "contaminated": n_items > 0})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return the rows with no match in ``find_leaks``, unchanged and including duplicates."""
    matches = _find_item_matches(
        docs, _prepare_benchmark_items(benchmark, settings), settings
    )
    leaks = matches.select("doc_id", "text_key").alias("leak")
    join_condition = F.expr(
        "doc.doc_id <=> leak.doc_id AND xxhash64(doc.text) = leak.text_key"
    )
    return docs.alias("doc").join(
        broadcast_if_small(leaks), join_condition, "left_anti"
    )


def _prepare_benchmark_items(benchmark: DataFrame, settings: LeakSettings) -> DataFrame:
    """Return distinct items with word and n-gram hashes; ``item_no`` hashes the word sequence."""

    def hash_items(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = WordSpans.normalised(batch["text"])
        first_indices, last_indices, hashes = _hash_ngrams(words, settings)
        fields = {
            "at": words.positions[first_indices],
            "last": words.positions[last_indices],
        }
        columns = {
            "item_id": batch["item_id"],
            "words": _to_list_array(words.hashes.view(np.int64), words.bounds),
            "grams": _to_ngram_lists(
                hashes, np.searchsorted(first_indices, words.bounds), **fields
            ),
        }
        return pa.record_batch(columns)

    id_type = benchmark.schema["item_id"].dataType.simpleString()
    ngrams_type = "array<struct<gram long, at long, last long>>"
    texts = benchmark.select("item_id", F.make_valid_utf8("text").alias("text"))
    items = map_text_batches(
        texts, hash_items, f"item_id {id_type}, words array<long>, grams {ngrams_type}"
    )
    items = items.filter(F.size("grams") > 0).withColumn("item_no", F.xxhash64("words"))
    return items.distinct()


def _find_item_matches(
    docs: DataFrame, items: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return one match per document and ``item_no``, with its min ``item_id`` and ``n_items``."""
    text = F.make_valid_utf8("text").alias("text")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), text
    )
    unique_items = items.groupBy("item_no", "words", "grams").agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("n_items")
    )
    with (
        set_aside(unique_items) as unique_items,
        set_aside(
            _count_corpus_words(texts.select("text"), unique_items)
        ) as word_counts,
        set_aside(_classify_ngrams(unique_items, word_counts, settings)) as ngrams,
        set_aside(_extract_templates(unique_items, ngrams, settings)) as templates,
        set_aside(_select_seeds(ngrams, templates)) as seeds,
        set_aside(
            _find_candidate_passages(texts, unique_items, seeds, settings)
        ) as passages,
    ):
        hits = _find_seed_hits(passages, seeds, "item_no")
        if not templates.isEmpty():
            hits = hits.unionByName(
                _expand_template_hits(passages, seeds, templates, settings)
            )
        pairs = _build_candidate_pairs(hits, passages, "item_no")
        pairs = pairs.join(broadcast_if_small(unique_items.drop("grams")), "item_no")

        align_udf = F.arrow_udf(_align_pairs, "score long, start long, end long")
        aligned = _trim_passages(pairs).withColumn(
            "best", align_udf("words", "passage")
        )
        score = F.col("best.score")
        item_length = F.size("words")
        metrics = F.struct(
            score.alias("score"),
            (score / (MATCH * item_length)).alias("similarity"),
            (F.col("offset") + F.col("best.start")).alias("word_start"),
            (F.col("offset") + F.col("best.end")).alias("word_end"),
        )
        best = F.max(
            F.when(score >= settings.needed_score(item_length), metrics)
        ).alias("copy")
        keys = ("doc_id", "text_key", "item_no", "item_id", "n_items")
        matches = aligned.groupBy(*keys).agg(best).filter("copy IS NOT NULL")
        return materialise(matches.select(*keys, "copy.*"), "leaks")


def _find_seed_hits(passages: DataFrame, seeds: DataFrame, key_col: str) -> DataFrame:
    """Find seed positions in passages by ``key_col``, either ``item_no`` or ``template_no``."""
    seeds = broadcast_if_small(seeds.select("gram", key_col).dropna())
    hits = passages.select("passage_no", F.inline("grams")).join(seeds, "gram")
    return hits.selectExpr("passage_no", key_col, "at AS first_seed", "at AS last_seed")


def _build_candidate_pairs(
    hits: DataFrame, passages: DataFrame, key_col: str
) -> DataFrame:
    """Aggregate seed hits to one row per passage and ``key_col``, and join the passage's words."""
    seed_bounds = F.min("first_seed").alias("first_seed"), F.max("last_seed").alias(
        "last_seed"
    )
    pairs = hits.groupBy("passage_no", key_col).agg(*seed_bounds)
    return pairs.join(passages.drop("grams").hint("merge"), "passage_no")


def _expand_template_hits(
    passages: DataFrame, seeds: DataFrame, templates: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Align each template once and propagate its hits to the items it sufficiently covers."""
    unique_templates = templates.select("template_no", "words").distinct()
    pairs = _build_candidate_pairs(
        _find_seed_hits(passages, seeds, "template_no"), passages, "template_no"
    )
    pairs = _trim_passages(
        pairs.join(broadcast_if_small(unique_templates), "template_no")
    )
    pairs = pairs.withColumn(
        "covered", F.arrow_udf(_count_covered_words, "long")("words", "passage")
    )
    hits = pairs.join(broadcast_if_small(templates.drop("words")), "template_no")
    hits = hits.filter(
        settings.beyond_boilerplate(F.col("covered"), F.col("item_words"))
    )
    return hits.select("passage_no", "item_no", "first_seed", "last_seed")


def _trim_passages(pairs: DataFrame) -> DataFrame:
    """Trim each passage, sized for the longest item, to its paired item's maximum span."""
    reach = F.size("words") * _MAX_SPAN_FACTOR
    start = F.greatest(F.col("first_seed") - reach, F.lit(0))
    length = F.col("last_seed") + reach - start
    trimmed = F.substring("passage", start * _HASH_BYTES + 1, length * _HASH_BYTES)
    return pairs.withColumns({"passage": trimmed, "offset": F.col("offset") + start})


def _hash_ngrams(
    words: WordSpans, settings: LeakSettings, sieve: BloomFilter | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, last word index and hash of each n-gram, in text order.

    If ``sieve`` is given, only n-grams that pass this Bloom filter are returned.
    """
    n, chunks = settings.seed_words, []
    for last_offset in range(n - 1, n + settings.skipped_words):
        first_indices = words.window_starts(last_offset + 1)
        hashes = words.spaced_hashes(first_indices, [*range(n - 1), last_offset])
        selected = sieve.passing(hashes) if sieve else slice(None)
        chunks.append(
            (
                first_indices[selected],
                first_indices[selected] + last_offset,
                hashes[selected],
            )
        )
    first_indices, last_indices, hashes = map(np.concatenate, zip(*chunks))
    order = np.argsort(first_indices, kind="stable")
    return first_indices[order], last_indices[order], hashes[order]


def _count_corpus_words(texts: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences of each item ``word``; the null word holds the total word count."""
    bloom_filter = BloomFilter.of(items.select(F.explode("words")))

    def count_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        hashes = WordSpans.normalised(batch["text"]).hashes
        unique_hashes, counts = np.unique(
            hashes[bloom_filter.passing(hashes)], return_counts=True
        )
        words = pa.concat_arrays(
            [pa.array(unique_hashes.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        return pa.record_batch({"word": words, "times": np.append(counts, len(hashes))})

    partial_counts = map_text_batches(texts, count_words, "word long, times long")
    return partial_counts.groupBy("word").agg(F.sum("times").alias("times"))


def _classify_ngrams(
    items: DataFrame, counts: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Flag whether each n-gram of an item is ``shared`` by many items and is a ``seed``."""
    total = max(
        1 + sum(row.times for row in counts.filter("word IS NULL").collect()),
        _MIN_TOTAL_WORDS,
    )
    ngrams = items.select("item_no", "words", F.inline("grams"))
    keys = ("at", "last", "gram")
    prefix = F.slice("words", F.col("at").cast("int") + 1, settings.seed_words - 1)
    ngram_words = F.explode(
        F.array_append(prefix, F.col("words")[F.col("last")])
    ).alias("word")
    words = ngrams.select("item_no", *keys, ngram_words).join(counts, "word", "left")
    bits = F.sum(
        F.log2(total / (1 + F.coalesce("times", F.lit(0)))).cast("decimal(9, 4)")
    )
    has_unseen_word = F.bool_or(F.col("times").isNull())
    ngrams = words.groupBy("item_no", *keys).agg(
        bits.alias("bits"), has_unseen_word.alias("absent")
    )

    by_ngram = items.select(
        F.explode(F.array_distinct("grams.gram")).alias("gram")
    ).groupBy("gram")
    shared = by_ngram.count().filter(F.col("count") > settings.template_items)
    ngrams = ngrams.join(shared, "gram", "left").withColumn(
        "shared", F.col("count").isNotNull()
    )

    # Rank n-grams with a word missing from the corpus last: they are the rarest but never match.
    window = Window.partitionBy(
        "item_no", "shared", F.floor(F.col("at") / settings.seed_spacing)
    )
    is_rarest = (
        F.row_number().over(window.orderBy("absent", F.desc("bits"), *keys)) == 1
    )
    span = settings.seed_spacing + settings.seed_words + settings.skipped_words - 1
    is_short = (
        F.max("at").over(Window.partitionBy("item_no"))
        < span + settings.seed_spacing - 1
    )
    is_seed = (F.col("bits") >= settings.rare_bits) | is_rarest | is_short
    return ngrams.select("item_no", *keys, "shared", is_seed.alias("seed"))


def _extract_templates(
    items: DataFrame, ngrams: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Return each item's template ``words`` and ``template_no``, omitting pure boilerplate."""
    prefix = F.sequence("at", F.col("at") + settings.seed_words - 1)
    positions = F.array_append(
        F.slice(prefix, 1, settings.seed_words - 1), F.col("last")
    )
    shared = ngrams.filter("shared").select(
        "item_no", F.explode(positions).alias("place")
    )
    shared = shared.groupBy("item_no").agg(
        F.array_sort(F.collect_set("place")).alias("places")
    )
    templates = items.join(shared, "item_no").select(
        "item_no",
        F.size("words").alias("item_words"),
        F.transform("places", lambda position: F.col("words")[position]).alias("words"),
    )
    templates = templates.filter(
        settings.beyond_boilerplate(F.size("words"), F.col("item_words"))
    )
    return templates.withColumn("template_no", F.xxhash64("words"))


def _select_seeds(ngrams: DataFrame, templates: DataFrame) -> DataFrame:
    """Return the seeds as distinct rows of ``gram`` and either ``item_no`` or ``template_no``."""
    item_seeds = ngrams.filter("seed AND NOT shared").select("gram", "item_no")
    template_seeds = (
        ngrams.filter("seed AND shared")
        .join(templates, "item_no")
        .select("gram", "template_no")
    )
    return item_seeds.unionByName(template_seeds, allowMissingColumns=True).distinct()


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, seeds: DataFrame, settings: LeakSettings
) -> DataFrame:
    """Extract the passages around candidate seeds and assign each a unique ``passage_no``."""
    max_length = items.agg(F.max(F.size("words"))).first()[0] or 1
    bloom_filter = BloomFilter.of(seeds.select("gram"))
    extract = partial(
        _extract_batch_passages,
        sieve=bloom_filter,
        reach=max_length * _MAX_SPAN_FACTOR,
        settings=settings,
    )
    ngrams_type = "array<struct<gram long, at long>>"
    schema = (
        f"doc_id long, text_key long, offset long, passage binary, grams {ngrams_type}"
    )
    return map_text_batches(texts, extract, schema).withColumn(
        "passage_no", F.monotonically_increasing_id()
    )


def _extract_batch_passages(
    batch: pa.RecordBatch, sieve: BloomFilter, reach: int, settings: LeakSettings
) -> pa.RecordBatch:
    """Group hits into one passage per ``reach``-word window, padded by ``reach`` on each side."""
    words = WordSpans.normalised(batch["text"])
    hits, _, hashes = _hash_ngrams(words, settings, sieve)
    hit_rows = np.searchsorted(words.bounds, hits, side="right") - 1
    offsets = find_run_offsets(hit_rows, (hits - words.bounds[hit_rows]) // reach)

    rows = hit_rows[offsets[:-1]]
    starts = np.maximum(hits[offsets[:-1]] - reach, words.bounds[rows])
    lengths = np.minimum(hits[offsets[1:] - 1] + reach, words.bounds[rows + 1]) - starts
    columns = {
        "doc_id": batch["doc_id"].take(rows),
        "text_key": batch["text_key"].take(rows),
        "offset": starts - words.bounds[rows],
        "passage": to_binary(
            words.hashes[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        ),
        "grams": _to_ngram_lists(
            hashes, offsets, at=hits - np.repeat(starts, np.diff(offsets))
        ),
    }
    return pa.record_batch(columns)


def _align_pairs(items: pa.Array, passages: pa.Array) -> pa.Array:
    """Align each pair, reusing results for items that differ only in words not in the passage."""
    cache, alignments = {}, []
    for item, passage in _iter_word_arrays(items, passages):
        in_passage = np.isin(item, passage)
        key = (
            np.trim_zeros(in_passage).tobytes(),
            item[in_passage].tobytes(),
            passage.tobytes(),
        )
        if key not in cache:
            cache[key] = tuple(align(item, passage))
        alignments.append(cache[key])
    return pa.array(
        alignments, pa.struct([(name, pa.int64()) for name in Alignment._fields])
    )


def _count_covered_words(templates: pa.Array, passages: pa.Array) -> pa.Array:
    """Count the words of each template spanned by its best alignment with the passage."""
    counts = []
    for template, passage in _iter_word_arrays(templates, passages):
        passage_span = align(template, passage)
        template_span = align(passage[passage_span.start : passage_span.end], template)
        counts.append(template_span.end - template_span.start)
    return pa.array(counts, pa.int64())


def _iter_word_arrays(
    items: pa.Array, passages: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for item, passage in zip(items, passages):
        yield item.values.to_numpy(), np.frombuffer(passage.as_py(), np.int64)


def _to_ngram_lists(
    hashes: np.ndarray, offsets: np.ndarray, **positions: np.ndarray
) -> pa.Array:
    ngrams = pa.record_batch({"gram": hashes.view(np.int64), **positions})
    return _to_list_array(ngrams.to_struct_array(), offsets)


def _to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
