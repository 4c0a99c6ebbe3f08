"""Test the built-in corpus queries on the sample tables."""

import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql.types import StructType

from kerbline.llm import queries
from kerbline.llm.__main__ import QUERIES, main
from tests.comparison import assert_same_rows
from tests.made_up import write_table

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string",
    "labels": "doc_id long, quality int, toxic int, text string, url string",
    "benchmark": "item_id long, text string, doc_id long",
    "pages": "page_id long, url string, doc_id long, quality int",
    "embeddings": "vec_id long, embedding array<float>",
}
CONFLICTING_COLUMNS = (
    "score string, size string, count string, id string, rank string, held_out string"
)


def read_table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def assign_folds(doc_ids, num_folds):
    return np.array(
        [zlib.crc32(str(doc_id).encode()) % num_folds for doc_id in doc_ids]
    )


def test_repeated_passages_match_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries.REPEATED_PASSAGES_SQL).fetchall()
    assert_same_rows(queries.repeated_passages(spark, medium_dir).collect(), expected)


def test_quality_accuracy_on_held_out_labels(spark, medium_dir):
    scores = queries.quality_scores(spark, medium_dir).toPandas()
    assert (scores.held_out == (assign_folds(scores.doc_id, 5) == 0)).all()
    held_out = scores[scores.held_out].merge(read_table(medium_dir, "labels"))
    assert (held_out.predicted == held_out.quality).mean() >= 0.97


def test_language_accuracy_on_held_out_documents(spark, medium_dir):
    predictions = queries.document_languages(spark, medium_dir).toPandas()
    assert (predictions.held_out == (assign_folds(predictions.doc_id, 4) == 2)).all()
    held_out = predictions[predictions.held_out].merge(
        read_table(medium_dir, "documents")
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97


def test_nearest_vectors_recall_against_brute_force(spark, medium_dir):
    embeddings = read_table(medium_dir, "embeddings")
    vectors = pd.DataFrame(list(embeddings.embedding), embeddings.vec_id, dtype=float)
    actual = queries.nearest_vectors(spark, medium_dir).toPandas()
    recalls = []
    for query_id in vectors.index[vectors.index % 100 == 0]:
        exact_neighbours = (
            ((vectors.drop(query_id) - vectors.loc[query_id]) ** 2)
            .sum(axis=1)
            .nsmallest(10)
            .index
        )
        recalls.append(
            actual[actual.query_id == query_id].vec_id.isin(exact_neighbours).sum() / 10
        )
    assert np.mean(recalls) >= 0.9


def test_cli_writes_shard_metadata_for_every_document(spark, small_dir, tmp_path):
    main(["balanced_shards", small_dir, f"{tmp_path}/shards"])
    shards = spark.read.parquet(f"{tmp_path}/shards").toPandas()
    joined = read_table(small_dir, "documents").merge(
        shards, how="left", validate="one_to_one"
    )
    assert list(joined.text_crc32) == [
        zlib.crc32(text.encode()) for text in joined.text
    ]
    assert list(joined["size"]) == [len(text.encode()) + 16 for text in joined.text]
    assert set(joined.shard) <= set(range(40))


@pytest.mark.parametrize("query", QUERIES)
def test_handles_all_null_columns_and_column_name_collisions(spark, tmp_path, query):
    for name, schema_ddl in TABLE_SCHEMAS.items():
        schema = StructType.fromDDL(f"{schema_ddl}, {CONFLICTING_COLUMNS}")
        write_table(tmp_path / f"{name}.parquet", [(0,), (1,)], schema)
    ids = sorted(row[0] for row in query(spark, str(tmp_path)).collect())
    assert ids == ([] if query is queries.nearest_vectors else [0, 1])
