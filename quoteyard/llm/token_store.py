"""Store a tokenized corpus in files that support random access to individual documents.

A store is a directory with three parts:

- ``frames``: one file per shard, in the ``seekable`` format, written by the executors;
- ``documents``: a Parquet index mapping each document to its file and frame;
- ``files``: a Parquet manifest of the files and their starting token offsets, written last.

Each task attempt writes to a unique file name, and only the attempt that Spark commits is indexed,
so orphaned files from lost executors are never read. Executors access the directory through Arrow's
file systems: HDFS, S3, Google Cloud Storage or a shared mount.
"""

from __future__ import annotations

import re
import uuid
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteyard.filesystem import Folder
from quoteyard.llm.batches import (
    TEXT_BATCH_BYTES,
    Batches,
    map_batches,
    sizes_to_offsets,
    rebatch_by_text_size,
)
from quoteyard.llm.seekable import CorruptFileError, FrameReader, FrameWriter
from quoteyard.llm.shards import shard_by_doc_id
from quoteyard.llm.tokenization import (
    TOKEN_ID_DTYPE,
    RUN_BYTES,
    Vocabulary,
    to_binary_slices,
    encoder_for,
)

_DOCUMENTS_SCHEMA = "doc_id bigint, file string, frame bigint, n_tokens bigint"
_FILES_SCHEMA = "file string, first_token bigint"
_TOKENS_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
_FRAMES_PER_REQUEST = 65_536


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    batches: Batches, uri: str, vocabulary: Vocabulary, level: int
) -> Batches:
    chunks = rebatch_by_text_size(batches, RUN_BYTES)
    if (first_chunk := next(chunks, None)) is None:
        return
    encoder, (fs, directory) = encoder_for(vocabulary), _resolve_filesystem(uri)
    file_name = f"{first_chunk['shard'][0].as_py():06d}-{uuid.uuid4().hex}.zst"
    with fs.open_output_stream(
        f"{directory}/{file_name}", None, TEXT_BATCH_BYTES
    ) as stream:
        writer = FrameWriter(stream, 2 if encoder.largest_id < 2**16 else 4, level)
        for chunk in chain([first_chunk], chunks):
            tokens, first_frame = encoder.encode(chunk["text"]), len(writer)
            for doc_id, (start, end) in zip(
                chunk["doc_id"].to_pylist(), pairwise(tokens.bounds)
            ):
                writer.add(doc_id, tokens.ids[start:end])
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "file": pa.repeat(file_name, len(chunk)),
                    "frame": np.arange(first_frame, len(writer)),
                    "n_tokens": np.diff(tokens.bounds),
                }
            )
        writer.finish()


def _read_file(
    file: pa.NativeFile, first_token: int, requested_frames: list[int] | None
) -> Batches:
    reader = FrameReader(file)
    frames_to_read = (
        np.arange(len(reader.doc_ids))
        if requested_frames is None
        else np.sort(requested_frames)
    )
    for frames, token_ids in reader.read(frames_to_read):
        token_counts = reader.bounds[frames + 1] - reader.bounds[frames]
        yield pa.record_batch(
            {
                "doc_id": reader.doc_ids.take(frames),
                "start": first_token + reader.bounds[frames],
                "n_tokens": token_counts,
                "ids": to_binary_slices(
                    token_ids.astype(TOKEN_ID_DTYPE), sizes_to_offsets(token_counts)
                ),
            }
        )


def _read_files(batches: Batches, uri: str) -> Batches:
    fs, directory = _resolve_filesystem(uri)
    for batch in batches:
        for row_index in range(len(batch)):
            (request,) = batch.slice(row_index, 1).to_pylist()
            with fs.open_input_file(f"{directory}/{request['file']}") as file:
                try:
                    yield from _read_file(
                        file, request["first_token"], request.get("frames")
                    )
                except CorruptFileError as error:
                    raise CorruptFileError(f"{request['file']}: {error}") from error


class TokenStore:
    """A token store in the directory ``path``, which must be accessible to all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._frames = f"{self._folder.uri}/frames"

    def _table(self, name: str, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder.path}/{name}")

    def write(
        self,
        docs: DataFrame,
        vocabulary: Vocabulary,
        shard_bytes: int = 32 * 1024 * 1024,
        level: int = 3,
    ) -> None:
        """Tokenize ``docs`` and write them in id order, about ``shard_bytes`` of text per file.

        Null or empty text is encoded as just the EOS token. Null ids sort last, rows with the same
        id are ordered by a hash of their text, and duplicate rows are kept. Each document is one
        frame regardless of length. Other columns are ignored, and empty input produces an empty
        store. Raises an error if the directory already contains a store.
        """
        self._folder.make("frames")
        write_shard = partial(
            _write_shard, uri=self._frames, vocabulary=vocabulary, level=level
        )
        index = map_batches(
            shard_by_doc_id(docs, shard_bytes).drop("key"),
            write_shard,
            _DOCUMENTS_SCHEMA,
        )
        index.write.parquet(f"{self._folder.path}/documents")
        # The unpartitioned window is safe: it has one row per shard, and the shard count is capped.
        first_token = F.sum(F.sum("n_tokens")).over(Window.orderBy("file")) - F.sum(
            "n_tokens"
        )
        by_file = self._table("documents", _DOCUMENTS_SCHEMA).groupBy("file")
        by_file.agg(first_token.alias("first_token")).write.parquet(
            f"{self._folder.path}/files"
        )

    def read(self, doc_ids: DataFrame | None = None) -> DataFrame:
        """Read all documents from the frames, or only those whose ``doc_id`` is in ``doc_ids``.

        ``ids`` holds a document's ``n_tokens`` token ids as little-endian unsigned 32-bit integers,
        and ``start`` is its token offset in the corpus. Only the requested frames are decompressed,
        and a checksum mismatch raises an error. Unknown and null document ids match no rows.
        """
        files = self._table("files", _FILES_SCHEMA)
        if doc_ids is None:
            requests = files.repartition(max(files.count(), 1))
        else:
            requests = (
                self._table("documents", _DOCUMENTS_SCHEMA)
                .join(doc_ids.select("doc_id"), "doc_id", "left_semi")
                .groupBy(
                    "file", F.floor(F.col("frame") / _FRAMES_PER_REQUEST).alias("part")
                )
                .agg(F.collect_list("frame").alias("frames"))
                .join(F.broadcast(files), "file")
            )
        return map_batches(
            requests, partial(_read_files, uri=self._frames), _TOKENS_SCHEMA
        )
