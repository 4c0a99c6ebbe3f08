"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-length segments, matching the backpropagation window used in
training, so that texts of any length fit the same dense batches. The network labels every byte,
and a document's probabilities are the mean over all of its bytes.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbline.llm.arrays import from_binary, concat_ranges, find_run_offsets
from kerbline.llm.gru import GruNetwork, train
from kerbline.llm.runtime import temp_column_name, map_text_column
from kerbline.operators.joins import broadcast_if_small
from kerbline.operators.reuse import set_aside

UNDETERMINED = "und"
SEGMENT_BYTES = 64

_SEGMENTS_PER_BATCH = 512
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class LanguageModel:
    """Language labels and their trained network, which is None if there are no languages."""

    languages: tuple[str, ...]
    network: GruNetwork | None

    def pooled(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely ``lang`` and its mean probability, ``score``."""
        sums = np.zeros((len(texts), len(self.languages)))
        for text_ids, mask, probs in self._label(texts):
            np.add.at(sums, text_ids, (probs * mask).sum(axis=1).T)
        scores = sums.max(axis=1) / np.maximum(sums.sum(axis=1), 1)
        predictions = pa.array(self.languages).take(sums.argmax(axis=1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang", "score"])

    def spans(self, texts: pa.Array) -> pa.Array:
        """Return each text's spans of consecutive bytes with the same predicted language."""
        _, offsets = from_binary(texts)
        batch_labels = [
            probs.argmax(axis=0).T[mask.T] for _, mask, probs in self._label(texts)
        ]
        labels = np.concatenate([np.empty(0, np.intp), *batch_labels])
        text_ids = np.repeat(np.arange(len(texts)), np.diff(offsets))
        runs = find_run_offsets(labels, text_ids)
        starts = runs[:-1]
        names = pa.array(self.languages)
        columns = [
            starts - offsets[text_ids[starts]],
            np.diff(runs),
            names.take(labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(columns, ["start", "length", "lang"])
        return pa.ListArray.from_arrays(
            np.searchsorted(starts, offsets).astype(np.int32), spans
        )

    def _label(
        self, texts: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        segments, mask, text_ids = _segment_texts(texts)
        for start in range(0, len(text_ids), _SEGMENTS_PER_BATCH):
            batch = slice(start, start + _SEGMENTS_PER_BATCH)
            yield text_ids[batch], mask[:, batch], self.network.probabilities(
                segments[:, batch]
            )


def fit_language_model(
    docs: DataFrame,
    max_documents: int = 8_000,
    segments_per_doc: int = 4,
    units: int = 16,
    steps: int = 200,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_documents`` rows.

    Rows are sampled by text hash, roughly balanced across languages. Each contributes
    ``segments_per_doc`` segments from an offset derived from the hash. Duplicates count once, and
    rows with a null language or no letters are excluded. Increase ``units`` and ``steps`` for many
    or similar languages.
    """
    labelled = docs.select(F.col("lang").cast("string"), "text").filter(
        "lang IS NOT NULL"
    )
    labelled = labelled.filter(_has_letter())
    lang_counts = labelled.groupBy("lang").agg(
        F.approx_count_distinct("text").alias("texts")
    )
    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    size = segments_per_doc * SEGMENT_BYTES
    start = 1 + text_hash % F.greatest(F.octet_length("text") - size + 1, F.lit(1))
    with set_aside(lang_counts) as lang_counts:
        # "turn" approximates a text's rank within its language when ordered by hash.
        excerpts = labelled.join(broadcast_if_small(lang_counts), "lang").select(
            (text_hash / 2.0**63 * F.col("texts")).alias("turn"),
            "lang",
            F.substring(F.col("text").cast("binary"), start.cast("int"), size).alias(
                "excerpt"
            ),
        )
        candidates = excerpts.filter(
            F.col("turn") * lang_counts.count() < max_documents
        ).distinct()
        sample = candidates.orderBy("turn", "lang").limit(max_documents).toArrow()
    if not len(sample):
        return LanguageModel((), None)
    languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    segments, mask, text_ids = _segment_texts(sample["excerpt"])
    return LanguageModel(
        tuple(languages), train(segments, mask, labels[text_ids], units, steps)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its probability ``score``, predicted from the full ``text`` alone.

    Texts that are null or have no letters get ``und`` with score 0, as does every text if the
    model has no languages. Ties are broken alphabetically. All rows are preserved, including
    duplicates, as are all other columns. Empty input gives empty output, and no shuffle is
    required.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    temp_col = temp_column_name()
    prediction = map_text_column(
        docs.sparkSession, model.pooled, "lang string, score double"
    )
    columns = {
        "lang_pred": F.when(_has_letter(), F.col(temp_col)["lang"]).otherwise(
            UNDETERMINED
        ),
        "score": F.when(_has_letter(), F.col(temp_col)["score"]).otherwise(0.0),
    }
    return docs.withColumn(temp_col, prediction).withColumns(columns).drop(temp_col)


def with_language_spans(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_spans`` for multilingual texts: byte spans of ``start``, ``length`` and ``lang``.

    The spans cover the whole text. The array is empty if the text is null or empty, or if the
    model has no languages.
    """
    schema = "array<struct<start long, length long, lang string>>"
    if not model.languages:
        return docs.withColumn("lang_spans", F.array().cast(schema))
    return docs.withColumn(
        "lang_spans", map_text_column(docs.sparkSession, model.spans, schema)
    )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _segment_texts(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return space-padded segments, a mask of non-padding bytes, and each segment's text index."""
    data, offsets = from_binary(texts)
    lengths = np.diff(offsets)
    segment_counts = -(-lengths // SEGMENT_BYTES)
    text_ids = np.repeat(np.arange(len(lengths)), segment_counts)
    remaining_bytes = lengths[text_ids] - SEGMENT_BYTES * concat_ranges(
        0, segment_counts
    )
    mask = np.arange(SEGMENT_BYTES) < remaining_bytes[:, None]
    segments = np.full(mask.shape, ord(" "), np.uint8)
    segments[mask] = _LOWERCASE_TABLE.take(data)
    return segments.T.copy(), mask.T.copy(), text_ids
