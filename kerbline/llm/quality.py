"""Document quality scoring from pairwise preferences, using the Bradley-Terry model.

A document's strength is a weighted sum of its text features, and one document is preferred to
another with probability ``sigmoid(strength - other strength)``. The weights minimise the logistic
loss over the feature differences of preference pairs. The corpus is then filtered at a quantile
of all its documents' strengths.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal
from kerbline.llm.arrays import lengths_to_offsets, from_binary, to_binary
from kerbline.llm.runtime import map_text_batches, materialise, map_text_column
from kerbline.llm.words import WordSpans
from kerbline.operators.quantiles import compute_column_quantiles

# Two implicit classes follow these: other ASCII, and lowercase letters plus all non-ASCII bytes.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n\r",
    ".,;:",
    "!?",
    "'\"()-",
)
_BYTE_CLASS_COUNT = len(_BYTE_CLASSES) + 2
_MAX_WORD_LENGTH = 16
_REPEAT_NGRAM_SIZES = (1, 2, 5)
FEATURE_COUNT = _BYTE_CLASS_COUNT**2 + _MAX_WORD_LENGTH + len(_REPEAT_NGRAM_SIZES) + 2

_BANDS_PER_UNIT = 32


@dataclass(frozen=True)
class Ranker:
    """A linear ranking model with one fitted weight per feature."""

    weights: tuple[float, ...]

    def strength(self, spark: SparkSession) -> Column:
        """Return the strength of each row's full ``text``. Null and empty texts have strength 0."""
        weights = np.array(self.weights)

        def compute_strengths(texts: pa.Array) -> pa.Array:
            return pa.array((extract_text_features(texts) * weights).sum(axis=1))

        return map_text_column(spark, compute_strengths, "double")


@dataclass(frozen=True)
class QualityFilter:
    """A ranker, its minimum strength threshold, and the corpus's ``strength`` per ``doc_id``."""

    ranker: Ranker
    threshold: float
    strengths: DataFrame

    def scores(self, pass_mark: float = 0.5) -> DataFrame:
        """Return the corpus strengths with a ``score`` from 0 to 1 and a ``kept`` flag.

        The score's odds are the odds of being preferred to a document at the threshold, scaled so
        that a document at the threshold scores ``pass_mark``.
        """
        odds_against = F.exp(self.threshold - F.col("strength"))
        score = pass_mark / (1 + (1 - pass_mark) * (odds_against - 1))
        is_kept = F.col("strength") >= self.threshold
        return self.strengths.withColumns(
            {"score": F.least(score, F.lit(1.0)), "kept": is_kept}
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Keep the rows that meet the threshold. Also works on new data, and needs no shuffle."""
        return docs.filter(self.ranker.strength(docs.sparkSession) >= self.threshold)


def fit_quality_filter(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_examples: int = 20_000,
) -> QualityFilter:
    """Fit a ranker on labels (``doc_id``, ``quality`` 0 or 1) and compute the corpus threshold.

    The ranker is fitted on at most ``max_examples`` labelled documents. The threshold is the exact
    ``reject_share`` quantile of all document strengths; documents at the threshold are kept. If
    ``reject_share`` is None, the value that best agrees with all the labels is used.

    Every row is scored on its full text, including rows with null or duplicate ids; null text is
    treated as empty. Null or unmatched labels are ignored, as are other columns. Unless there is
    both a positive and a negative example, all strengths are 0 and all documents are kept. Empty
    input produces no scores.
    """
    labels = labels.select("doc_id", "quality").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    ranker = fit_ranker(docs, build_preference_pairs(matched_labels, max_examples))
    strength = ranker.strength(docs.sparkSession).alias("strength")
    strengths = materialise(docs.select("doc_id", strength), "strengths")

    share = (
        find_best_reject_share(strengths, labels)
        if reject_share is None
        else reject_share
    )
    if not 0 <= share <= 1:
        raise ValueError(f"the share to reject must be from 0 to 1, got {share}")
    threshold = compute_column_quantiles(strengths, ["strength"], [share])[
        "strength"
    ].values[share]
    return QualityFilter(ranker, threshold or 0.0, strengths)


def build_preference_pairs(
    labels: DataFrame, max_examples: int = 20_000, num_pairs: int = 50_000
) -> DataFrame:
    """Sample pairs of a positive (``winner_id``) and a negative (``loser_id``) document.

    Each class contributes at most half of ``max_examples``. Sampling and pairing are hash-based.
    """
    pair_ids = labels.sparkSession.range(num_pairs, numPartitions=1)
    id_columns = []
    counts = dict(labels.groupBy("quality").count().collect())
    max_per_class = max_examples // 2
    unit_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 1) / 2.0**63
    for name, quality in (("winner_id", 1), ("loser_id", 0)):
        in_sample = (F.col("quality") == quality) & (
            unit_hash * counts.get(quality, 0) <= max_per_class
        )
        sample = (
            labels.filter(in_sample)
            .select("doc_id")
            .orderBy(unit_hash)
            .limit(max_per_class)
            .collect()
        )
        index = F.pmod(F.xxhash64("id", F.lit(name)), F.lit(max(len(sample), 1))).cast(
            "int"
        )
        sampled_ids = array_literal([row.doc_id for row in sample], "array<bigint>")
        id_columns.append(F.get(sampled_ids, index).alias(name))
    return pair_ids.select(*id_columns).dropna()


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    max_pairs: int = 50_000,
    penalty: float = 1e-5,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` hash-sampled (``winner_id``, ``loser_id``) pairs.

    Features are computed on the executors, and only the sampled documents' features are collected.
    Duplicate pairs count once per occurrence; pairs with an unknown document are dropped.
    """
    spark = docs.sparkSession
    id_cols = ("winner_id", "loser_id")
    valid_pairs = preferences.select(
        *(F.col(name).cast("long") for name in id_cols)
    ).dropna()
    pairs = valid_pairs.orderBy(F.xxhash64(*id_cols)).limit(max_pairs).toArrow()
    winners, losers = (pairs[name].to_numpy() for name in id_cols)
    sampled_ids = array_literal(np.union1d(winners, losers).tolist(), "array<bigint>")
    sampled_ids_df = spark.range(1, numPartitions=1).select(
        F.explode(sampled_ids).alias("doc_id")
    )

    def extract_batch_features(batch: pa.RecordBatch) -> pa.RecordBatch:
        features = extract_text_features(batch["text"]).ravel()
        serialised = to_binary(features, FEATURE_COUNT * np.arange(len(batch) + 1))
        return pa.record_batch({"doc_id": batch["doc_id"], "features": serialised})

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    texts = texts.join(F.broadcast(sampled_ids_df), "doc_id", "left_semi")
    examples = map_text_batches(
        texts, extract_batch_features, "doc_id long, features binary"
    )
    examples = examples.groupBy("doc_id").agg(F.min("features").alias("features"))
    examples = examples.toArrow().sort_by("doc_id")

    ids = examples["doc_id"].to_numpy()
    features = from_binary(examples["features"], np.float64)[0].reshape(
        -1, FEATURE_COUNT
    )
    has_both_docs = np.isin(winners, ids) & np.isin(losers, ids)
    differences = features[np.searchsorted(ids, winners[has_both_docs])]
    differences -= features[np.searchsorted(ids, losers[has_both_docs])]
    return Ranker(tuple(minimise_pairwise_loss(differences, penalty).tolist()))


def minimise_pairwise_loss(differences: np.ndarray, penalty: float) -> np.ndarray:
    """Run Newton's method on ``mean(log(1 + exp(-differences @ w))) + penalty / 2 * w @ w``."""
    num_pairs, num_features = differences.shape
    weights = np.zeros(num_features)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -(differences @ w)).mean() + penalty / 2 * w @ w

    for _ in range(50 if num_pairs else 0):
        error_prob = (1 - np.tanh(differences @ weights / 2)) / 2
        gradient = penalty * weights - error_prob @ differences / num_pairs
        scaled = (
            differences * np.sqrt(error_prob * (1 - error_prob) / num_pairs)[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(num_features), gradient
        )
        if gradient @ step < 1e-12:
            break
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
    return weights


def find_best_reject_share(strengths: DataFrame, labels: DataFrame) -> float:
    """Return the quantile of all document strengths that misclassifies the fewest labels.

    Ties are broken towards the midpoint of the equally good cutoffs. One row per strength band
    (histogram bin) is collected; features and weights are bounded, so the number of bands is too.
    """
    band = F.floor(F.col("strength") * _BANDS_PER_UNIT).alias("band")
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    counts = (
        F.count("*"),
        *(F.count_if(F.col("quality") == label) for label in (0, 1)),
    )
    histogram = (
        strengths.join(doc_labels, "doc_id", "left")
        .groupBy(band)
        .agg(*counts)
        .collect()
    )
    if not histogram:
        return 0.0
    bands, *band_counts = np.array(sorted(histogram)).T
    cum_rows, cum_negatives, cum_positives = (
        lengths_to_offsets(count) for count in band_counts
    )
    net_errors = (cum_positives - cum_negatives)[:-1]
    minima = np.flatnonzero(net_errors == net_errors.min())
    if not minima[0]:
        return 0.0
    cutoff_idx = minima[2 * bands[minima] > bands[minima[0] - 1] + bands[minima[-1]]][0]
    return float((cum_rows[cutoff_idx] + 0.5) / cum_rows[-1])


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature vector per full text, independent of any language's vocabulary.

    The features are the square roots of the relative frequencies of byte-class bigrams and word
    lengths, the fractions of repeated word n-grams and consecutive duplicate words, and the log
    word count.
    """
    words = WordSpans.between_spaces(texts)
    num_texts = len(texts)
    byte_counts = np.diff(words.text_bounds)
    word_counts = np.maximum(words.counts, 1)

    classes = _BYTE_CLASS_TABLE.take(words.data)
    prev_classes = np.roll(classes, 1)
    prev_classes[words.text_bounds[:-1][byte_counts > 0]] = _BYTE_CLASS_TABLE[ord("\n")]
    bigrams = np.split(
        prev_classes * _BYTE_CLASS_COUNT + classes, words.text_bounds[1:-1]
    )
    bigram_counts = np.array(
        [np.bincount(codes, minlength=_BYTE_CLASS_COUNT**2) for codes in bigrams]
    )

    length_bins = words.owners * _MAX_WORD_LENGTH + np.minimum(
        words.ends - words.starts, _MAX_WORD_LENGTH
    )
    length_counts = np.bincount(
        length_bins - 1, minlength=num_texts * _MAX_WORD_LENGTH
    ).reshape(num_texts, -1)

    repeats = [_find_repeated_ngrams(words, n) for n in _REPEAT_NGRAM_SIZES]
    pair_starts = words.window_starts(2)
    repeats.append(
        words.owners[
            pair_starts[words.hashes[pair_starts] == words.hashes[pair_starts + 1]]
        ]
    )
    return np.column_stack(
        [
            np.sqrt(bigram_counts / np.maximum(byte_counts, 1)[:, None]),
            np.sqrt(length_counts / word_counts[:, None]),
            *(
                np.bincount(text_idx, minlength=num_texts) / word_counts
                for text_idx in repeats
            ),
            np.log1p(words.counts) / 10,
        ]
    )


def _find_repeated_ngrams(words: WordSpans, n: int) -> np.ndarray:
    """Return the text index of each word n-gram that has already occurred in the same text."""
    starts = words.window_starts(n)
    hashes = (words.window_hashes(starts, n) >> 24).view(np.int64)
    ngram_keys = np.sort(words.owners[starts] << 40 | hashes)
    return ngram_keys[1:][ngram_keys[1:] == ngram_keys[:-1]] >> 40


def _classify_byte(byte: int) -> int:
    matches = (
        class_id for class_id, chars in enumerate(_BYTE_CLASSES) if chr(byte) in chars
    )
    return next(matches, len(_BYTE_CLASSES) + (byte > 127 or chr(byte).islower()))


_BYTE_CLASS_TABLE = np.array([_classify_byte(byte) for byte in range(256)], np.uint8)
