"""Queries that run the corpus operators on the full tables in a data folder."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import (
    decontamination,
    language,
    neighbours,
    packing,
    quality,
    sharding,
    simhash,
    substrings,
    token_files,
    url_filter,
)
from kerbline.llm.runtime import materialise
from kerbline.llm.tokenizing import Vocabulary
from kerbline.sources.storage import new_scratch_path

QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 40
URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row belongs to ``fold``, based on the CRC-32 of its ``doc_id`` string."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)


def read_quality_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the 20% held out to evaluate the quality filter."""
    return read_table(spark, folder, "labels").filter(~in_fold(0, 5))


def load_packing_vocabulary() -> Vocabulary:
    return Vocabulary.load("byte_bpe_50k.json", end_id=0)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return whether each document contains a benchmark item, along with its closest match."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    flagged = decontamination.with_contamination(
        docs, read_table(spark, folder, "benchmark")
    )
    best_match_cols = ("item_id", "score", "similarity", "word_start", "word_end")
    return flagged.select("doc_id", "contaminated", "n_items", *best_match_cols)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a filter fitted on the training labels."""
    docs = read_table(spark, folder, "documents")
    quality_filter = quality.fit_quality_filter(
        docs, read_quality_training_labels(spark, folder)
    )
    return quality_filter.scores(QUALITY_THRESHOLD).select(
        "doc_id",
        in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to rules mined from labels.

    The last number in the URL path is the page's ``doc_id``. A page is used as a blocked training
    example if that document is labelled low quality or toxic.
    """
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    last_number = F.regexp_extract(
        url_filter.url_path(F.col("url")), r"(?<!\d)(\d++)\D*+$", 1
    )
    keyed_pages = pages.withColumn("doc_id", last_number.try_cast("long"))
    labelled = keyed_pages.join(read_table(spark, folder, "labels"), "doc_id")
    is_blocked = (F.col("quality") == 0) | (F.col("toxic") == 1)
    mined_rules = url_filter.mine_rules(
        labelled.select(keyed_pages.url, is_blocked.alias("blocked"))
    )
    listed_rules = url_filter.create_listed_rules(spark, URL_RULES)
    return url_filter.classify_urls(pages, listed_rules, mined_rules).drop("url")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate component."""
    groups = simhash.find_near_duplicate_groups(read_table(spark, folder, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of 40 contiguous shards of near-equal size."""
    checksum = F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32")
    docs = read_table(spark, folder, "documents")
    sizes = materialise(
        docs.select("doc_id", sharding.document_size().alias("size"), checksum), "sizes"
    )
    return sharding.assign_shards(sizes, NUM_SHARDS, F.col("size")).select(
        *sizes.columns,
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document piece's position after best-fit packing into 2,048-token sequences."""
    pieces = packing.split_into_pieces(
        read_table(spark, folder, "documents"), load_packing_vocabulary()
    )
    return packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    normalised_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(F.coalesce(normalised_text, F.lit("")), 256).alias("kept_sha256")
    return substrings.remove_duplicate_substrings(docs).select(
        "doc_id", "n_words", "n_removed", digest
    )


REPEATED_PASSAGES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
), judged AS (
    SELECT *, size = 13 AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS repeated
    FROM windows
), marked AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS cut
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (cut) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT cut), '')) AS kept_sha256
FROM texts LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % 100 == 0)
    results = neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, k=10
    )
    return results.withColumnRenamed("distance", "score")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to seekable token files, then read back and summarise each document."""
    output_path = new_scratch_path(spark, "token-files")
    vocabulary = Vocabulary.load("word_bpe_49k.json", end_id=2)
    token_files.write_token_files(
        read_table(spark, folder, "documents"), output_path, vocabulary
    )
    tokens_df = token_files.read_token_files(spark, output_path)
    return tokens_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with a model fitted on a 75% training split."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    model = language.fit_language_model(docs.filter(~held_out))
    predictions = language.with_language(docs, model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )
