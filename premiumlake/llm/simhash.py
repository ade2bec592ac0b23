"""Near-duplicate documents by SimHash fingerprints found through Golay codewords.

A fingerprint has 64 bits: bit i is set if it is set in more than half of the
hashes of the text's shingles.  Two texts are linked if few bits differ.  To
find such pairs without comparing all, parts of each fingerprint are decoded
to the codewords of the binary Golay code near them.  That code has 4,096
words of 23 bits, and every 23-bit value lies within 3 bits of exactly one.
Two values that differ in at most 2 bits therefore share a codeword within
4 bits of both, and a value has at most 6 of these.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from premiumlake.llm.components import connected_components
from premiumlake.llm.words import WHITE_SPACE, Words, split_words, text_slices
from premiumlake.sources.tables import checkpoint_dir

SHINGLE_WORDS = 4
MAX_BITS = 4
#: Shingles that are hashed and counted at once.
COUNTED = 1 << 17
#: Fingerprints of one key that are compared in one group; longer lists are split into blocks
#: of this size, and every pair of blocks is a group of its own.
BLOCK = 50_000


def fingerprints(words: Words, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """The 64-bit fingerprint of each text; zero for a text without words."""
    n = words.counts
    shingles = np.where(n >= shingle_words, n - shingle_words + 1, np.minimum(n, 1))
    first = np.concatenate([[0], np.cumsum(shingles)])
    starts, data, digest = words.starts, words.data.tobytes(), xxhash.xxh64_intdigest
    ones = np.zeros((len(n), 64), np.int64)
    for i in range(0, first[-1], COUNTED):
        shingle = np.arange(i, min(i + COUNTED, first[-1]))
        owner = np.searchsorted(first, shingle, side="right") - 1
        at = words.first[owner] + shingle - first[owner]
        begin, end = starts[at].tolist(), words.ends[at + np.minimum(n[owner], shingle_words) - 1].tolist()
        hashes = np.fromiter((digest(data[b:e], 42) for b, e in zip(begin, end)), "<u8", len(begin))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        new = np.flatnonzero(np.diff(owner, prepend=-1))
        ones[owner[new]] += np.add.reduceat(bits, new, axis=0, dtype=np.int32)
    over = ones * 2 > shingles[:, None]
    return np.packbits(over, axis=1, bitorder="little").view("<u8").ravel().astype(np.uint64)


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every row; a null text has no words."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found = fingerprints(split_words(batch["text"], WHITE_SPACE), shingle_words)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found.view(np.int64))], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(add, f"doc_id {id_type}, fingerprint long")


#: Generator polynomial of the binary Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GOLAY = 0b110001110101


def _remainder(value: np.ndarray) -> np.ndarray:
    """Of 23-bit values divided by the generator; zero for codewords."""
    value = value.copy()
    for bit in range(22, 10, -1):
        value ^= (value >> bit & 1) * (GOLAY << (bit - 11))
    return value


@cache
def _near_errors() -> np.ndarray:
    """For each remainder, the up to 6 errors of at most 4 bits that leave it; -1 where there are fewer."""
    errors = np.array([sum(1 << b for b in bits) for size in range(5) for bits in combinations(range(23), size)])
    table, filled = np.full((2048, 6), -1), np.zeros(2048, int)
    for error, left in zip(errors, _remainder(errors)):
        table[left, filled[left]] = error
        filled[left] += 1
    return table


def near_codewords(value: np.ndarray) -> np.ndarray:
    """Numbers from 0 to 4095 of the codewords within 4 bits of each 23-bit value; -1 where there are fewer."""
    errors = _near_errors()[_remainder(value)]
    return np.where(errors < 0, -1, (value[:, None] ^ errors) >> 11)


def search_keys(fingerprint: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number of the fingerprint, key) so that any two within 4 bits share a key.

    The bits are cut into parts of 23, 23 and 18 bits.  Either both long parts
    differ in at most 2 bits and share a codeword each; or one differs in 3 or
    more, and of the other two parts one is equal and the other off by at most one bit.
    """
    value = fingerprint.view(np.int64)
    low, mid, high = value & 0x7FFFFF, value >> 23 & 0x7FFFFF, value >> 46 & 0x3FFFF
    near_low, near_mid = near_codewords(low), near_codewords(mid)
    both = np.where((near_low[:, :, None] < 0) | (near_mid[:, None, :] < 0), -1,
                    near_low[:, :, None] << 12 | near_mid[:, None, :]).reshape(len(value), -1)
    kinds = [both, np.where(near_low < 0, -1, near_low << 18 | high[:, None]),
             np.where(near_mid < 0, -1, near_mid << 18 | high[:, None]), low[:, None], mid[:, None]]
    keys = np.concatenate([np.where(k < 0, -1, k << 3 | i) for i, k in enumerate(kinds)], axis=1)
    row, column = np.nonzero(keys >= 0)
    return row, keys[row, column]


def _key_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = batch["fingerprint"].to_numpy()
        for i in range(0, len(found), 20_000):
            row, key = search_keys(found[i:i + 20_000])
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(found[i + row]), batch["doc_id"].take(pa.array(i + row))],
                                             ["key", "fingerprint", "doc_id"])


def link_group(values: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray]:
    """Links (i, j) that connect what pairs within ``max_bits`` connect, at most one for each value."""
    left, ends, roots = np.arange(1, len(values)), [], []
    root, waiting = 0, [0] if len(values) else []
    while waiting:
        at = waiting.pop()
        near = np.bitwise_count(values[left] ^ values[at]) <= max_bits
        ends.append(left[near])
        roots.append(np.full(near.sum(), root))
        waiting.extend(left[near].tolist())
        left = left[~near]
        if not waiting and len(left):
            root, left = int(left[0]), left[1:]
            waiting = [root]
    return np.concatenate(ends or [left]), np.concatenate(roots or [left])


def _link_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each group of equal (key, part); rows come sorted by these."""

    def links(table: pa.Table) -> pa.RecordBatch:
        key, part = table["key"].to_numpy(), table["part"].to_numpy()
        value, ids = table["fingerprint"].to_numpy().view(np.uint64), table["doc_id"].to_numpy()
        new = np.flatnonzero(np.diff(key, prepend=key[0] - 1) | np.diff(part, prepend=part[0]))
        size = np.diff(new, append=len(key))
        a, b = [], []
        for lag in range(1, 8):  # short groups, all at once
            group = np.repeat(size, size) <= 8
            at = np.flatnonzero(group[:-lag] & (key[lag:] == key[:-lag]) & (part[lag:] == part[:-lag])) if len(key) > lag else []
            at = at[np.bitwise_count(value[at] ^ value[at + lag]) <= MAX_BITS] if len(at) else np.zeros(0, int)
            a.append(ids[at])
            b.append(ids[at + lag])
        for start, n in zip(new[size > 8].tolist(), size[size > 8].tolist()):
            i, j = link_group(value[start:start + n])
            a.append(ids[start + i])
            b.append(ids[start + j])
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(a)), pa.array(np.concatenate(b))], ["a", "b"])

    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = table if rest is None else pa.concat_tables([rest, table]).combine_chunks()
        if not table.num_rows:
            continue
        key, part = table["key"].to_numpy(), table["part"].to_numpy()
        open_ = int(np.flatnonzero((key != key[-1]) | (part != part[-1]))[-1]) + 1 if (key[0], part[0]) != (key[-1], part[-1]) else 0
        if open_:
            yield links(table.slice(0, open_))
        rest = table.slice(open_)
    if rest is not None and rest.num_rows:
        yield links(rest)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Group rows whose fingerprints are connected by links of at most ``MAX_BITS`` differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest
    id in the group, one row for each row of ``docs``.  Texts that are null or
    without words have fingerprint zero and are linked like others.  A row with
    a null id has a group only by its fingerprint, and never names one.
    Equal fingerprints are searched for once, so exact copies add no work.
    """
    checkpoint_dir(docs.sparkSession)
    marked = add_fingerprints(docs, shingle_words).checkpoint()
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").checkpoint()
    id_type = distinct.schema["doc_id"].dataType.simpleString()
    keys = distinct.mapInArrow(_key_rows, f"key long, fingerprint long, doc_id {id_type}")
    blocks = (keys.groupBy("key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"))
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("blocks", F.lit(1))).cast("int")
    parts = (keys.join(blocks, "key", "left").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)))
             .select("key", (F.least("own", "other") * 100_000 + F.greatest("own", "other")).alias("part"),
                     "fingerprint", "doc_id"))
    links = (parts.repartition("key", "part").sortWithinPartitions("key", "part")
             .mapInArrow(_link_rows, f"a {id_type}, b {id_type}"))
    groups = connected_components(links)
    named = (distinct.join(groups, distinct["doc_id"] == groups["node"], "left")
             .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id")))
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by 4-word shingles and at most 4 differing bits.

    Returns ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id``.
    """
    groups = near_duplicate_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def keep_one_of_each(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their near-duplicate group.

    Rows with the same id count as one document; rows without an id stay.
    """
    copies = near_duplicate_groups(docs, shingle_words).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
