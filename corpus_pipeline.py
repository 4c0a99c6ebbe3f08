"""From raw documents to packed training sequences, in five stages.

Each stage takes the Spark session, the previous stage's output, and the input directory, which
also contains ``labels`` and ``benchmark``. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py INPUT OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.llm import decontamination, packing, quality, simhash, substrings
from kerbline.llm.queries import (
    load_packing_vocabulary,
    read_quality_training_labels,
    read_table,
)
from kerbline.llm.runtime import tidy_scope
from kerbline.session import session_builder
from kerbline.sources.storage import new_scratch_path, temporary_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Classification uses only the text, so duplicate rows get the same result. Null text is treated
    as empty. If the input lacks either positive or negative labels, all documents are kept.
    """
    return quality.fit_quality_filter(
        docs, read_quality_training_labels(spark, sf_dir)
    ).apply(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash (3-word shingles, Hamming distance up to 2).

    Each cluster keeps the row with the lowest id, nulls last. Exact duplicates form one cluster,
    as do all texts that are null or contain no words.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SimHashSettings(3, max_distance=2)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 13 or more words that occur in an earlier document, and update ``n_chars``.

    Documents with every word removed are dropped. Those with none removed, including null and
    empty texts, are unchanged. Null ids sort last, and rows that share an id are not deduplicated
    against each other.
    """
    input_row = F.struct("*").withField("text", F.lit("")).alias("given")
    deduped_df = substrings.remove_duplicate_substrings(
        docs.select("doc_id", "text", input_row)
    )
    is_changed = F.col("n_removed") > 0
    row = F.col("given").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_changed, length).otherwise(F.col("given.n_chars"))
        )
    retained_df = deduped_df.filter(
        ~is_changed | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text contains a benchmark item. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a sequence.

    Every row is packed; null or empty text yields only the end-of-document token. Use
    ``packing.assemble_sequences`` to convert the result to one row per sequence.
    """
    pieces = packing.split_into_pieces(docs, load_packing_vocabulary())
    packed_df = packing.assign_pieces_to_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids"))
    )
    return packed_df.select(*packed_df.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on ``documents``, each reading the previous stage's Parquet output.

    The final stage writes to ``output``, a new directory that defaults to a shared scratch path,
    and the result is read back from there. All intermediate output is deleted.
    """
    output = output or new_scratch_path(spark, "packed-corpus")
    docs = read_table(spark, sf_dir, "documents")
    with temporary_folder(spark, "corpus-stages") as staging_dir:
        for name, stage in STAGES:
            stage_path = output if name == STAGES[-1][0] else f"{staging_dir}/{name}"
            with tidy_scope(spark):
                stage(spark, docs, sf_dir).write.parquet(stage_path)
            docs = spark.read.parquet(stage_path)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run_pipeline(session_builder("corpus-pipeline").getOrCreate(), *sys.argv[1:])
