"""Token ids of documents in Parquet files that can be read selectively.

Documents are encoded with a given tokenizer and written in order of id.  The
token lists are dictionary-encoded and the ids and counts delta-encoded; small
row groups and pages with page indexes let a reader fetch single documents or
only their metadata.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.llm.words import text_slices
from premiumlake.sources.tables import checkpoint_dir

END_ID = 2
#: Pieces of text whose ids a worker remembers; beyond that it starts anew.
REMEMBERED = 400_000
#: Pieces given to the tokenizer at once.
ENCODED = 20_000
#: Bytes of text whose ids are put together at once.
SLICE_BYTES = 4 << 20
PARQUET = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#first": "false",
    "parquet.enable.dictionary#n_tokens": "false",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
}


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Cut texts before each space that follows a character other than white space.

    A byte-level tokenizer that keeps a space with the word after it never
    joins characters across such a place, so the pieces can be encoded apart.
    Returns the pieces and the number of the first piece of each text.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    solid = (data > 32) & (data < 127)
    solid[1:] |= data[:-1] == 0xC3  # the letters of Western European languages, in two bytes
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = solid[:-1] & (data[1:] == 32)
    cut[offsets[:-1][np.diff(offsets) > 0]] = True
    cut = np.flatnonzero(cut)
    pieces = pa.StringArray.from_buffers(len(cut), pa.py_buffer(np.append(cut, len(data)).astype(np.int32)),
                                         pa.py_buffer(np.ascontiguousarray(data)))
    return pieces, np.searchsorted(cut, offsets)


class PieceEncoder:
    """Encodes texts by their distinct pieces, with a byte-level tokenizer.

    Distinct pieces are encoded as one text.  As each id stands for a fixed
    number of bytes, the ids of a piece are those that cover its bytes.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token)  # one character for each byte
        self._forget()

    def _forget(self) -> None:
        self.known, self.ids, self.range = pa.array([], pa.string()), np.zeros(0, np.int32), np.zeros((2, 0), np.int64)

    def encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces one after another, and where each piece's ids begin and end."""
        if not len(pieces):
            return np.zeros(0, np.int32), np.zeros((2, 0), np.int64)
        _, offsets, data = pieces.buffers()
        offsets = np.frombuffer(offsets, np.int32)[pieces.offset:pieces.offset + len(pieces) + 1].astype(np.int64)
        data = np.frombuffer(data, np.uint8)
        last, before = data[offsets[1:] - 1], data[np.maximum(offsets[1:] - 2, 0)]
        joins = (data[offsets[:-1]] == 32) & (((last > 32) & (last < 127)) | (before == 0xC3))
        order = np.concatenate([np.flatnonzero(joins), np.flatnonzero(~joins)])
        texts = [b"".join(pieces.filter(pa.array(joins)).cast(pa.binary()).to_pylist()).decode(),
                 *pieces.filter(pa.array(~joins)).to_pylist()]
        found = [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate(found)
        reach = np.concatenate([[0], np.cumsum(np.diff(offsets)[order])])
        start = np.searchsorted(np.cumsum(self.width[ids]), reach, side="right")
        begin, end = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
        begin[order], end[order] = start[:-1], start[1:]
        return ids, np.stack([begin, end])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, each closed with END_ID, and where each text's ids start."""
        pieces, first = split_pieces(texts)
        if not len(pieces):
            return np.full(len(texts), END_ID, np.int32), np.arange(len(texts) + 1)
        coded = pieces.dictionary_encode()
        if len(self.known) > REMEMBERED:
            self._forget()
        new = coded.dictionary.filter(pc.is_null(pc.index_in(coded.dictionary, self.known)))
        for i in range(0, len(new), ENCODED):
            ids, range_ = self.encode_pieces(new.slice(i, ENCODED))
            self.range = np.concatenate([self.range, range_ + len(self.ids)], axis=1)
            self.ids = np.concatenate([self.ids, ids])
        self.known = pa.concat_arrays([self.known, new])
        ids, (begin, end) = self.ids, self.range
        index = pc.index_in(coded.dictionary, self.known).to_numpy()[coded.indices.to_numpy()]
        length = (end - begin)[index]
        reach = np.concatenate([[0], np.cumsum(length)])
        text_start = reach[first] + np.arange(len(first))  # each text before adds an end id
        found = np.full(text_start[-1], END_ID, np.int32)
        inside = np.ones(len(found), bool)
        inside[text_start[1:] - 1] = False
        found[inside] = ids[np.repeat(begin[index] - reach[:-1], length) + np.arange(reach[-1])]
        return found, text_start


@lru_cache(1)
def _encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for all tasks of a worker."""
    return PieceEncoder(tokenizer)


def write_token_files(docs: DataFrame, tokenizer: str, path: str) -> None:
    """Write ``doc_id``, ``tokens``, ``n_tokens``, ``part`` and ``first`` of every row in order of id.

    ``tokenizer`` is the tokenizer's definition in JSON.  ``first`` is the
    number of ids before the row within its part; parts are numbered in order.
    Null texts are empty and have the end id alone; rows with a null id come
    first, and rows with equal ids stay together.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, done = _encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, start = encoder.encode(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.ListArray.from_arrays(pa.array(start.astype(np.int32)), pa.array(ids)),
                 pa.array(np.diff(start)), pa.array(np.full(len(start) - 1, part, np.int32)), pa.array(done + start[:-1])],
                ["doc_id", "tokens", "n_tokens", "part", "first"])
            done += len(ids)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"doc_id {id_type}, tokens array<int>, n_tokens long, part int, first long")
     .write.options(**PARQUET).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``tokens``, ``n_tokens`` and ``start``, the number of ids in all documents before."""
    rows = spark.read.parquet(path)
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    before = F.coalesce(F.sum("size").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each task that wrote, so it can be sent to all readers.
    return (rows.join(F.broadcast(parts.select("part", before.alias("before"))), "part")
            .select("doc_id", "tokens", "n_tokens", (F.col("before") + F.col("first")).alias("start")))


def add_checksum(tokens: DataFrame) -> DataFrame:
    """``ids_crc32`` in place of ``tokens``: CRC-32 of the ids as little-endian 32-bit integers."""
    names = [c for c in tokens.columns if c != "tokens"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch["tokens"]
            ids, at = lists.values.to_numpy().astype("<u4"), lists.offsets.to_numpy()
            sums = [crc32(ids[a:b]) for a, b in zip(at[:-1], at[1:])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(sums, pa.int64())], [*names, "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "tokens")
    return tokens.mapInArrow(add, f"{fields}, ids_crc32 long")


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and return them as read back.

    ``tokenizer_file`` defaults to byte_bpe_50k.json in the folder TOKENIZER_DIR names.
    """
    spark = docs.sparkSession
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokenizer = json.dumps(json.load(file))
    path = f"{checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(docs, tokenizer, path)
    return read_token_files(spark, path)


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Position, length and checksum of every document's token ids, taken from its token files."""
    tokens = encode_documents(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return add_checksum(tokens).select("doc_id", "start", "n_tokens", "ids_crc32")
