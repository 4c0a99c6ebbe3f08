"""Test the five pipeline stages on a synthetic corpus with injected bad and duplicate documents."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

import corpus_pipeline
from kerbline.llm.queries import load_packing_vocabulary
from tests.llm.corpus import make_edge_case_rows, generate_text
from tests.made_up import write_table

EXTRA_COLUMNS = (
    "score",
    "row",
    "given",
    "n_words",
    "repeats",
    "doc",
    "leak",
    "text_key",
    "length",
    "a.b",
)
CORPUS_SCHEMA = "doc_id long, text string, n_chars long, " + ", ".join(
    f"`{name}` string" for name in EXTRA_COLUMNS
)
ITEM = generate_text(5000, 30)
PASSAGE = generate_text(5001, 60)


def write_corpus(folder, rows, labels):
    docs = [
        (doc_id, text, len(text or ""), *["given"] * len(EXTRA_COLUMNS))
        for doc_id, text in rows
    ]
    tables = {
        "documents": (docs, CORPUS_SCHEMA),
        "labels": (labels, "doc_id long, quality int"),
        "benchmark": ([(1, ITEM)], "item_id long, text string"),
    }
    for name, (table_rows, schema_ddl) in tables.items():
        write_table(
            folder / f"{name}.parquet", table_rows, StructType.fromDDL(schema_ddl)
        )
    return str(folder)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Return the pipeline's input rows, followed by the output rows of each stage."""
    rows = [(doc_id, generate_text(doc_id, 30 + 4 * doc_id)) for doc_id in range(60)]
    rows += [
        (doc_id, generate_text(doc_id, 90).upper().replace(" ", "$$$ "))
        for doc_id in range(60, 90)
    ]
    rows += [
        (100, rows[3][1]),
        (101, rows[4][1].capitalize() + "\n"),
        (102, f"{generate_text(102, 40)} {PASSAGE}"),
        (103, f"{PASSAGE} {generate_text(103, 40)}"),
        (104, PASSAGE),
        (105, f"{generate_text(105, 40)} {ITEM}"),
        *make_edge_case_rows(),
    ]
    labels = [(doc_id, int(doc_id < 60)) for doc_id in range(0, 90, 2)]
    folder = write_corpus(tmp_path_factory.mktemp("corpus"), rows, labels)
    stage_dfs = [spark.read.parquet(f"{folder}/documents.parquet")]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, stage_dfs[-1], folder).write.parquet(f"{folder}/{name}")
        stage_dfs.append(spark.read.parquet(f"{folder}/{name}"))
    return [df.collect() for df in stage_dfs]


def test_each_stage_drops_only_expected_documents(outputs):
    ids_by_stage = [{row.doc_id for row in rows} & set(range(900)) for rows in outputs]
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [set(range(60, 90)), {100, 101}, {104}, {105}, set()]


def test_preserves_columns_and_removes_duplicate_passages(outputs):
    for rows in outputs[:-1]:
        assert rows[0].__fields__ == outputs[0][0].__fields__
        assert {row[name] for row in rows for name in EXTRA_COLUMNS} == {"given"}
    cleaned_by_id = {row.doc_id: row for row in outputs[-2]}
    assert cleaned_by_id[102].text.endswith(PASSAGE)
    assert (cleaned_by_id[103].text, cleaned_by_id[103].n_chars) == (
        generate_text(103, 40),
        len(generate_text(103, 40)),
    )


def test_packed_token_ids_decode_to_cleaned_text(outputs):
    (packed_row,) = (row for row in outputs[-1] if row.doc_id == 103)
    tokenizer = Tokenizer.from_str(load_packing_vocabulary().definition)
    assert tokenizer.decode(
        np.frombuffer(packed_row.ids, "<u4")[:-1].tolist()
    ) == generate_text(103, 40)


def test_empty_corpus_completes_and_leaves_only_output_checkpoint(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_dirs = set(checkpoint_dir.glob("*/"))
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(tmp_path, [], [(1, 1), (2, 0)])
    ).isEmpty()
    (new_dir,) = set(checkpoint_dir.glob("*/")) - existing_dirs
    assert new_dir.name.startswith("packed-corpus")
