"""Store a corpus as compressed token ids with random access to individual documents.

Tasks write files in the ``seekable`` format to ``frames/``. A Parquet table, ``manifest/``, lists
them in order with their id ranges and token offsets. Each task attempt uses unique file names and
only files in the manifest are read, so failed or speculative attempts cannot corrupt the output.
The folder can be on any file system that Arrow supports: local or mounted, HDFS, S3 or GCS.
"""

import uuid
from collections.abc import Collection, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.constants import array_literal
from kerbline.llm.arrays import lengths_to_offsets, slice_by_weight, to_binary
from kerbline.llm.prefix_sums import with_prefix_sums
from kerbline.llm.runtime import id_nulls_last, get_shuffle_partitions, iter_text_slices
from kerbline.llm.seekable import FrameReader, FrameWriter
from kerbline.llm.tokenizing import ID_TYPE, PORTION_BYTES, Vocabulary
from kerbline.operators.reuse import set_aside
from kerbline.shipping import distribute_library
from kerbline.sources.storage import resolve_arrow_path, exists

_DOCUMENTS_PER_FILE = 2**18
_TOKENS_PER_BATCH = 2**20
_MANIFEST_SCHEMA = "file string, file_no long, first_id long, last_id long, documents long, n_tokens long"


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: Vocabulary, file_tokens: int = 2**26
) -> None:
    """Tokenize each text without truncation and write the tokens in ascending ``doc_id`` order.

    A file rolls over once it holds ``file_tokens`` tokens; documents are never split. Token ids
    take two bytes if the vocabulary fits, otherwise four. Null and empty texts encode to just the
    end-of-document token. Duplicate rows are all written, ties are broken by text hash, and null
    ids sort last. Other columns are ignored, and empty input yields an empty manifest. Raises
    ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds token files already")
    distribute_library(spark)
    texts_df = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    sort_keys = (id_nulls_last(), F.xxhash64("text"))
    sorted_df = texts_df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    write_partition = partial(
        _write_files, folder=folder, vocabulary=vocabulary, file_tokens=file_tokens
    )
    with set_aside(sorted_df.mapInArrow(write_partition, _MANIFEST_SCHEMA)) as files_df:
        manifest_df, _ = with_prefix_sums(
            files_df, F.col("file_no"), {"start": F.col("n_tokens")}
        )
        manifest_df.write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, doc_ids: Collection[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids``, optionally filtered by ``doc_ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. Files are pruned by id range, and only the requested documents' frames are
    decompressed. Unknown ids are ignored, and a corrupt frame fails the task.
    """
    distribute_library(spark)
    manifest_df = spark.read.parquet(f"{folder}/manifest")
    requested_ids = None if doc_ids is None else frozenset(doc_ids)
    if requested_ids is not None:
        id_array = array_literal(sorted(requested_ids), "array<bigint>")
        id_range = (manifest_df.first_id, manifest_df.last_id)
        manifest_df = manifest_df.filter(
            F.exists(id_array, lambda doc_id: doc_id.between(*id_range))
        )
    files_df = manifest_df.select("file", "start").repartition(
        get_shuffle_partitions(spark)
    )
    read_partition = partial(_read_files, folder=folder, wanted=requested_ids)
    return files_df.mapInArrow(
        read_partition, "doc_id long, start long, n_tokens long, ids binary"
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    vocabulary: Vocabulary,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(f"{folder}/frames")
    partition_id = TaskContext.get().partitionId()
    documents = _encode_documents(batches, vocabulary)
    for file_idx, first_doc in enumerate(documents):
        file_name = f"tokens-{partition_id:07}-{file_idx:05}-{uuid.uuid4().hex}.zst"
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}", None, buffer_size=2**20
        ) as stream:
            writer = FrameWriter(stream, 2 if vocabulary.largest_id() < 2**16 else 4)
            for doc_id, token_ids in chain([first_doc], documents):
                writer.add(doc_id, token_ids)
                if (
                    writer.n_tokens >= file_tokens
                    or len(writer.doc_ids) >= _DOCUMENTS_PER_FILE
                ):
                    break
            writer.finish()
        non_null_ids = [doc_id for doc_id in writer.doc_ids if doc_id is not None]
        file_stats = {
            "file_no": (partition_id << 32) + file_idx,
            "first_id": min(non_null_ids, default=None),
            "last_id": max(non_null_ids, default=None),
            "documents": len(writer.doc_ids),
            "n_tokens": writer.n_tokens,
        }
        columns = {
            key: pa.array([value], pa.int64()) for key, value in file_stats.items()
        }
        yield pa.record_batch({"file": [file_name], **columns})


def _encode_documents(
    batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary
) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], PORTION_BYTES):
            token_ids, offsets = vocabulary.encode(batch["text"][row_slice])
            yield from zip(
                batch["doc_id"][row_slice].to_pylist(),
                np.split(token_ids, offsets[1:-1]),
            )


def _read_files(
    batches: Iterator[pa.RecordBatch], folder: str, wanted: frozenset[int] | None
) -> Iterator[pa.RecordBatch]:
    filesystem, path = resolve_arrow_path(f"{folder}/frames")
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with filesystem.open_input_file(f"{path}/{entry['file']}") as stream:
            reader = FrameReader(stream, stream.size())
            doc_ids, token_counts = pa.array(reader.doc_ids, pa.int64()), np.diff(
                reader.token_bounds
            )
            selected_frames = np.flatnonzero(
                [wanted is None or doc_id in wanted for doc_id in reader.doc_ids]
            )
            for frame_slice in slice_by_weight(
                token_counts[selected_frames], _TOKENS_PER_BATCH
            ):
                frames = selected_frames[frame_slice]
                token_ids = np.concatenate(
                    [reader.ids(frame) for frame in frames], dtype=ID_TYPE
                )
                columns = {
                    "doc_id": doc_ids.take(frames),
                    "start": entry["start"] + reader.token_bounds[frames],
                    "n_tokens": token_counts[frames],
                    "ids": to_binary(
                        token_ids, lengths_to_offsets(token_counts[frames])
                    ),
                }
                yield pa.record_batch(columns)
