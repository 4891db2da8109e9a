"""Store token ids as Arrow files of fixed-length sequences for zero-copy reads during training.

A *shard* is an Arrow IPC file: a stream of record batches and a footer that indexes them. Each row
is one sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``documents`` holds
document start offsets. Documents may span sequences; only a shard's last sequence is padded.

Each task attempt writes its shard under a unique name. The Parquet table ``manifest`` lists only
the shards of committed attempts, so a lost executor leaves at most an orphan file.
"""

import uuid
from array import array
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fragledger.files import HadoopDirectory
from fragledger.llm.arrays import iter_chunks, lists, sizes_to_offsets
from fragledger.llm.frames import shuffle_partitions, text_or_empty
from fragledger.llm.segments import CHUNK_BYTES, SegmentCache, segment_texts
from fragledger.llm.vocabularies import PreTokenizer, load_tokenizer
from fragledger.llm.workers import ship_package
from fragledger.operators.ordering import preceding_frame

_MANIFEST = "manifest"
# Map Hadoop URI schemes to their pyarrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    sequence_length: int = 2048,
    batch_sequences: int = 256,
) -> None:
    """Write each text's token ids followed by ``end_id`` to a new ``folder``, in ``doc_id`` order.

    There is one shard per shuffle partition, and the folder must be accessible to pyarrow on all
    executors. A null or empty text yields only ``end_id``; a long text spans multiple sequences.
    Null ids sort first, and rows with duplicate ids are all written, ordered by text. An empty
    table produces an empty manifest.
    """
    spark = docs.sparkSession
    tokenizer = load_tokenizer(tokenizer_path)
    ship_package(spark)
    encoder = spark.sparkContext.broadcast(_Encoder(tokenizer))
    id_dtype = (
        np.uint16 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else np.uint32
    )
    batcher = _TokenBatcher(sequence_length, batch_sequences)
    # Spark resolves an unqualified path on the cluster file system, but pyarrow uses local disk.
    uri = HadoopDirectory(spark, folder).uri()

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[_Documents]:
        for chunk in (
            chunk for batch in batches for chunk in iter_chunks(batch, CHUNK_BYTES)
        ):
            ids, offsets = encoder.value.encode(chunk["text"])
            terminated_ids = np.insert(ids.astype(id_dtype), offsets[1:], end_id)
            yield _Documents(
                chunk["doc_id"], offsets[:-1] + np.arange(len(chunk)), terminated_ids
            )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if first_batch := next(batches, None):
            yield _write_shard(
                uri, batcher.pack(encode_batches(chain([first_batch], batches)))
            )

    shards = (
        docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        .repartitionByRange("doc_id", F.substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(
            write_partition, "shard LONG, file STRING, n_sequences LONG, n_tokens LONG"
        )
    )
    preceding_shards = preceding_frame(Window.orderBy("shard"))
    shards.select(
        "*",
        F.zeroifnull(F.sum("n_sequences").over(preceding_shards)).alias(
            "first_sequence"
        ),
        F.zeroifnull(F.sum("n_tokens").over(preceding_shards)).alias("first_token"),
    ).write.parquet(f"{folder}/{_MANIFEST}")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens`` and ``packed_ids``.

    ``start`` is the document's global token offset, excluding padding. ``packed_ids`` holds the
    token ids, including the end id, as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    uri = HadoopDirectory(spark, folder).uri()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (shard for batch in batches for shard in batch.to_pylist()):
            token_offset = shard["first_token"]
            with _open(uri, shard["file"]) as source:
                for documents in _iter_document_batches(pa.ipc.open_file(source)):
                    yield documents.as_rows(token_offset)
                    token_offset += len(documents.ids)

    return (
        spark.read.parquet(f"{folder}/{_MANIFEST}")
        .repartitionById(shuffle_partitions(spark), F.col("shard").cast("int"))
        .mapInArrow(
            read_shards, "doc_id LONG, start LONG, n_tokens LONG, packed_ids BINARY"
        )
    )


class TokenSequences:
    """Random-access dataset where ``sequences[i]`` returns ``(input_ids, attention_mask)``.

    Both are Arrow arrays that point into the shard, which is memory-mapped if it is a local file.
    """

    def __init__(self, folder: str):
        filesystem, root = _locate(folder)
        manifest = pq.read_table(f"{root}/{_MANIFEST}", filesystem=filesystem).sort_by(
            "shard"
        )
        self._folder = folder
        self._files = manifest["file"].to_pylist()
        self._offsets = sizes_to_offsets(np.asarray(manifest["n_sequences"]))

    def __len__(self) -> int:
        return int(self._offsets[-1])

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        index = range(len(self))[index]
        shard = np.searchsorted(self._offsets, index, "right") - 1
        with _open(self._folder, self._files[shard]) as source:
            reader = pa.ipc.open_file(source)
            batch_size = int(reader.schema.metadata[b"batch_sequences"])
            batch_index, row = divmod(int(index - self._offsets[shard]), batch_size)
            batch = reader.get_batch(batch_index)
        return batch["input_ids"][row].values, batch["attention_mask"][row].values


@dataclass(frozen=True)
class _Documents:
    """A chunk of the token stream, with the ids and offsets of the documents that start in it."""

    doc_ids: pa.Array
    starts: np.ndarray
    ids: np.ndarray

    def after(self, previous: "_Documents | None") -> "_Documents":
        if previous is None:
            return self
        return _Documents(
            pa.concat_arrays([previous.doc_ids, self.doc_ids]),
            np.concatenate([previous.starts, self.starts + len(previous.ids)]),
            np.concatenate([previous.ids, self.ids]),
        )

    def split(self, offset: int) -> tuple["_Documents", "_Documents"]:
        n_docs = int(np.searchsorted(self.starts, offset))
        return (
            _Documents(self.doc_ids[:n_docs], self.starts[:n_docs], self.ids[:offset]),
            _Documents(
                self.doc_ids[n_docs:], self.starts[n_docs:] - offset, self.ids[offset:]
            ),
        )

    def as_rows(self, token_offset: int) -> pa.RecordBatch:
        ids_per_doc = np.split(self.ids.astype("<u4"), self.starts[1:])
        return pa.record_batch(
            {
                "doc_id": self.doc_ids,
                "start": self.starts + token_offset,
                "n_tokens": np.diff(self.starts, append=len(self.ids)),
                "packed_ids": [token_ids.tobytes() for token_ids in ids_per_doc],
            }
        )


@dataclass(frozen=True)
class _TokenBatcher:
    """Packs the token stream into fixed-size record batches."""

    sequence_length: int
    batch_sequences: int

    def pack(self, chunks: Iterable[_Documents]) -> Iterator[pa.RecordBatch]:
        batch_tokens = self.sequence_length * self.batch_sequences
        buffer = None
        for chunk in chunks:
            buffer = chunk.after(buffer)
            while len(buffer.ids) > batch_tokens:
                full_chunk, buffer = buffer.split(batch_tokens)
                yield self._batch(full_chunk)
        yield self._batch(buffer)

    def _batch(self, chunk: _Documents) -> pa.RecordBatch:
        length = self.sequence_length
        n_tokens = len(chunk.ids)
        padding = (0, -n_tokens % length)
        ids = np.pad(chunk.ids, padding)
        mask = np.pad(np.ones(n_tokens, bool), padding)
        doc_starts = pa.StructArray.from_arrays(
            [chunk.doc_ids, (chunk.starts % length).astype(np.int32)],
            ["doc_id", "offset"],
        )
        list_offsets = np.searchsorted(chunk.starts, np.arange(0, len(ids) + 1, length))
        columns = {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(ids), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
            "documents": lists(doc_starts, list_offsets),
        }
        return pa.record_batch(
            columns, metadata={"batch_sequences": str(self.batch_sequences)}
        )


class _Encoder:
    """Encodes batches of texts with the ``tokenizers`` library, caching results per segment."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._splitter = PreTokenizer(tokenizer)
        self._cache: SegmentCache[bytes] = SegmentCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        segments = segment_texts(texts, self._splitter.cut)
        return segments.concatenate(
            self._cache.look_up(segments.distinct, self._pack_ids)
        )

    def _pack_ids(self, segments: list[str]) -> list[bytes]:
        pre_tokenize = self._splitter.split
        tokenize = self._tokenizer.model.tokenize

        def encode_segment(text: str) -> list[int]:
            if (pieces := pre_tokenize(text)) is None:
                return self._tokenizer.encode(text, add_special_tokens=False).ids
            return [token.id for piece in pieces for token in tokenize(piece)]

        return [array("i", encode_segment(text)).tobytes() for text in segments]


def _write_shard(folder: str, batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch:
    """Write this task's shard and return its manifest entry."""
    shard, (filesystem, root) = TaskContext.get().partitionId(), _locate(folder)
    filename = f"shard-{shard:06d}-{uuid.uuid4().hex}.arrow"
    first_batch = next(batches)
    entry = {"shard": shard, "file": filename, "n_sequences": 0, "n_tokens": 0}
    filesystem.create_dir(root)
    with (
        filesystem.open_output_stream(f"{root}/{filename}") as sink,
        pa.ipc.new_file(sink, first_batch.schema) as writer,
    ):
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            entry["n_sequences"] += len(batch)
            entry["n_tokens"] += batch["attention_mask"].values.true_count
    return pa.RecordBatch.from_pylist([entry])


def _iter_document_batches(
    reader: pa.ipc.RecordBatchFileReader,
) -> Iterator[_Documents]:
    """Yield a shard's token stream in chunks aligned to document boundaries."""
    buffer = None
    for batch in map(reader.get_batch, range(reader.num_record_batches)):
        sequences = batch["input_ids"]
        documents = batch["documents"]
        doc_ids, offsets = documents.flatten().flatten()
        row_indices = np.asarray(documents.value_parent_indices())
        ids = np.asarray(sequences.values.filter(batch["attention_mask"].values))
        starts = row_indices * sequences.type.list_size + np.asarray(offsets)
        buffer = _Documents(doc_ids, starts, ids).after(buffer)
        if len(buffer.starts) > 1:
            complete_docs, buffer = buffer.split(buffer.starts[-1])
            yield complete_docs
    yield buffer


def _locate(folder: str) -> tuple[fs.FileSystem, str]:
    scheme, colon, rest = folder.partition(":")
    filesystem, root = fs.FileSystem.from_uri(
        _SCHEMES.get(scheme, scheme) + colon + rest
    )
    return (
        fs.LocalFileSystem(use_mmap=True)
        if filesystem.type_name == "local"
        else filesystem
    ), root


def _open(folder: str, filename: str) -> pa.NativeFile:
    filesystem, root = _locate(folder)
    return filesystem.open_input_file(f"{root}/{filename}")
