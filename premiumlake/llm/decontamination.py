"""Benchmark passages in training text, found with suffix arrays.

Each slice of the documents gets its own suffix array over words: the places
where a benchmark passage can start, sorted by the words that follow.  Every
suffix of every benchmark text is then looked up by binary search, which finds
all places in the slice that repeat a window of it word for word.  From these
places on, matches are followed to their full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premiumlake.llm.words import ALPHANUMERIC, split_words, text_slices
from premiumlake.sources.tables import checkpoint_dir

WINDOW_WORDS = 10
#: Bytes of benchmark text looked for in one go; more is looked for in several passes over each slice.
PASS_BYTES = 16 << 20

OVERLAP = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("spans", T.ArrayType(T.StructType([T.StructField("first_word", T.LongType()),
                                                     T.StructField("n_words", T.LongType())]))),
    T.StructField("items", T.ArrayType(T.StringType())),
    T.StructField("longest", T.ArrayType(T.StructType([
        T.StructField("item", T.StringType()), T.StructField("n_words", T.LongType()),
        T.StructField("first_word", T.LongType()), T.StructField("item_word", T.LongType())])))])


@dataclass
class BenchmarkWindows:
    """The distinct windows of a set of benchmark texts."""

    vocabulary: pa.Array  # the texts' words; the codes in windows are their places here, from 1
    windows: np.ndarray  # one row of WINDOW_WORDS codes each; short texts are filled up with 0
    length: np.ndarray  # words of each window
    owner: np.ndarray  # numbers of the texts that have window 0, then 1, ...
    owner_start: np.ndarray
    suffix: np.ndarray  # the window that each suffix begins with, text after text
    suffix_start: np.ndarray  # where the suffixes of each text start there, then their number
    names: list[str | None]


def benchmark_windows(names: list[str | None], texts: pa.Array) -> BenchmarkWindows:
    """The window that each suffix begins with; a text of fewer words, but not none, is one window."""
    words = split_words(texts, ALPHANUMERIC)
    coded = words.array().dictionary_encode()
    codes = np.concatenate([coded.indices.to_numpy() + 1, np.zeros(WINDOW_WORDS, int)]).astype(np.int64)
    n = words.counts
    suffixes = np.where(n >= WINDOW_WORDS, n - WINDOW_WORDS + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), suffixes)
    start = words.first[text] + np.arange(len(text)) - np.repeat(np.cumsum(suffixes) - suffixes, suffixes)
    length = np.minimum(n[text], WINDOW_WORDS)
    place = np.arange(WINDOW_WORDS)
    rows = np.where(place < length[:, None], codes[start[:, None] + place], 0)
    windows, of = np.unique(rows, axis=0, return_inverse=True)
    pairs = np.unique(np.stack([of.ravel(), text], axis=1), axis=0) if len(text) else np.zeros((0, 2), int)
    return BenchmarkWindows(coded.dictionary, windows, (windows > 0).sum(axis=1), pairs[:, 1],
                            np.searchsorted(pairs[:, 0], np.arange(len(windows) + 1)),
                            of.ravel(), np.concatenate([[0], np.cumsum(suffixes)]), names)


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Places in ``codes`` ordered by the WINDOW_WORDS codes from there on (past the end counts as 0)."""
    rank, depth = codes.astype(np.int64), 1
    while depth < WINDOW_WORDS:
        step = min(depth, WINDOW_WORDS - depth)
        later = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (rank.max(initial=0) + 1) + later, return_inverse=True)[1] + 1
        depth += step
        if depth < WINDOW_WORDS:
            rank[codes == 0] = 0
    return np.argsort(rank, kind="stable")


def _search(codes: np.ndarray, order: np.ndarray, windows: np.ndarray, length: np.ndarray, after: bool) -> np.ndarray:
    """For each window the first place in ``order`` whose suffix begins with it or is larger (``after``: is larger)."""
    low, high = np.zeros(len(windows), np.int64), np.full(len(windows), len(order))
    while (low < high).any():
        mid = (low + high) // 2
        at = order[np.minimum(mid, len(order) - 1)]
        sign, tied = np.zeros(len(windows), np.int64), np.arange(len(windows))
        for k in range(WINDOW_WORDS):
            tied = tied[(sign[tied] == 0) & (length[tied] > k)]
            sign[tied] = np.sign(codes[at[tied] + k] - windows[tied, k])
        right = ((sign < 0) | (after & (sign == 0))) & (low < high)
        low, high = np.where(right, mid + 1, low), np.where(right | (low >= high), high, mid)
    return low


def find_windows(texts: pa.Array, sought: BenchmarkWindows):
    """Places of all windows: (words of each text, first word, text, length, window) of each occurrence."""
    words = split_words(texts, ALPHANUMERIC)
    nothing = np.zeros(0, np.int64)
    if not len(sought.windows) or not len(words.ends):
        return words, nothing, nothing
    codes = pc.fill_null(pc.index_in(words.array(), sought.vocabulary), -1).to_numpy().astype(np.int64) + 1
    # A window can only stand where all words are known, so the array covers such runs alone.
    ends_text = np.zeros(len(codes) + 1, bool)
    ends_text[words.first] = True
    begin = np.flatnonzero((codes > 0) & (ends_text[:-1] | (np.concatenate([[0], codes[:-1]]) == 0)))
    end = np.flatnonzero((codes > 0) & (ends_text[1:] | (np.concatenate([codes[1:], [0]]) == 0))) + 1
    long = end - begin >= sought.length.min()
    begin, size = begin[long], (end - begin)[long]
    if not len(begin):
        return words, nothing, nothing
    # Runs are put one after another with a 0 behind each.
    start = np.cumsum(size + 1) - size - 1
    place = np.repeat(begin - start, size + 1) + np.arange((size + 1).sum())
    known = np.concatenate([codes, [0]])[place]
    known[start + size] = 0
    order = suffix_array(known)
    padded = np.concatenate([known, np.zeros(WINDOW_WORDS, np.int64)])
    low = _search(padded, order, sought.windows, sought.length, False)
    high = _search(padded, order, sought.windows, sought.length, True)
    window = np.repeat(np.arange(len(low)), high - low)
    at = order[np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange(len(window))]
    return words, place[at], window


def longest_run(at: np.ndarray, window: np.ndarray, item: np.ndarray) -> tuple[int, int, int]:
    """The longest run of windows that a document and an item share: its windows, and its start in both.

    ``window`` are the numbers of the windows at the ascending places ``at`` of
    the document, ``item`` those at places 0, 1, ... of the item; they share at
    least one.  Of equally long runs the first in the document counts, then the
    first in the item.  Runs are told apart by numbers that stand for twice as
    many windows each time, so repetitive texts take no longer than others.
    """
    n = len(at)
    places = np.concatenate([at, at[-1] + 2 + np.arange(len(item))])

    def joined(left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
        """Numbers of the runs made of a ``left`` and the ``right`` that starts ``step`` places on; -1 for none."""
        to = np.minimum(np.searchsorted(places, places + step), len(places) - 1)
        whole = (places[to] == places + step) & (left >= 0) & (right[to] >= 0)
        out = np.full(len(places), -1)
        out[whole] = np.unique(left[whole] * (right.max() + 1) + right[to[whole]], return_inverse=True)[1]
        return out

    def shared(runs: np.ndarray) -> np.ndarray:
        return np.isin(runs[:n], runs[n:]) & (runs[:n] >= 0)

    powers = [np.unique(np.concatenate([window, item]), return_inverse=True)[1]]
    while shared(longer := joined(powers[-1], powers[-1], 1 << (len(powers) - 1))).any():
        powers.append(longer)
    runs, length = powers[-1], 1 << (len(powers) - 1)
    for k in reversed(range(len(powers) - 1)):
        longer = joined(runs, powers[k], length)
        if shared(longer).any():
            runs, length = longer, length + (1 << k)
    first = int(np.argmax(shared(runs)))
    return length, int(at[first]), int(np.argmax(runs[n:] == runs[first]))


def _longest_matches(at: np.ndarray, window: np.ndarray, items: set[int], sought: BenchmarkWindows) -> Iterator[dict]:
    """The longest match of a document, whose windows stand at ``at``, with each of ``items``."""
    order = np.argsort(window, kind="stable")
    ordered = window[order]
    for i in items:
        own = sought.suffix[sought.suffix_start[i]:sought.suffix_start[i + 1]]
        different = np.unique(own)
        low, high = np.searchsorted(ordered, different), np.searchsorted(ordered, different, side="right")
        mine = order[np.repeat(high - np.cumsum(high - low), high - low) + np.arange((high - low).sum())]
        mine = mine[np.argsort(at[mine])]
        length, first, item_word = longest_run(at[mine], window[mine], own)
        yield {"item": sought.names[i], "n_words": length - 1 + int(sought.length[own[0]]), "first_word": first,
               "item_word": item_word}


def _overlaps(batches: Iterator[pa.RecordBatch], sought: BenchmarkWindows, names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches):
        words, at, window = find_windows(batch["text"], sought)
        change = np.bincount(at, minlength=len(words.ends) + 1) - np.bincount(
            at + sought.length[window], minlength=len(words.ends) + 1)
        hit = np.cumsum(change[:-1]) > 0
        by_text = np.argsort(words.text_of(at), kind="stable")
        at, window = at[by_text], window[by_text]
        bounds = np.searchsorted(words.text_of(at), np.arange(batch.num_rows + 1))
        found = []
        for i, old in enumerate(batch["overlap"].to_pylist()):
            first, last = words.first[i], words.first[i + 1]
            numbers, covered = set(), hit[first:last]
            here = slice(bounds[i], bounds[i + 1])
            for w in np.unique(window[here]):
                numbers.update(sought.owner[sought.owner_start[w]:sought.owner_start[w + 1]].tolist())
            numbers = {x for x in numbers if sought.names[x] is not None}
            items = {sought.names[x] for x in numbers}
            matches = list(_longest_matches(at[here] - first, window[here], numbers, sought))
            if old:
                covered = covered.copy()
                for span in old["spans"]:
                    covered[span["first_word"]:span["first_word"] + span["n_words"]] = True
                items.update(old["items"])
                matches += old["longest"]
            edge = np.flatnonzero(np.diff(covered.astype(np.int8), prepend=0, append=0)) if covered.any() else []
            matches.sort(key=lambda m: (-m["n_words"], m["first_word"], m["item"], m["item_word"]))
            longest = {m["item"]: m for m in reversed(matches)}  # an id can have several texts
            found.append({"n_words": int(last - first), "items": sorted(items),
                          "longest": [m for m in matches if longest[m["item"]] is m],
                          "spans": [{"first_word": int(a), "n_words": int(b - a)} for a, b in zip(edge[::2], edge[1::2])]})
        columns = [batch[c] for c in names[:-1]]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(found, _ARROW_OVERLAP)], names)


_ARROW_OVERLAP = pa.struct([
    ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())]))),
    ("items", pa.list_(pa.string())),
    ("longest", pa.list_(pa.struct([("item", pa.string()), ("n_words", pa.int64()), ("first_word", pa.int64()),
                                    ("item_word", pa.int64())])))])


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with ``overlap``: what each text repeats word for word from ``benchmark`` (item_id, text).

    ``overlap`` holds the number of words, the longest stretches of words that
    benchmark windows cover, and the sorted ids of the items these belong to.
    ``longest`` has the longest verbatim match with each of these items, longest
    first: its words, and the numbers of its first word in the text and in the
    item (from 0).  Of equally long matches the first in the text counts.
    Words are runs of ASCII letters, digits and other characters outside ASCII,
    compared in lower case.  Null and empty texts have no words and no overlap;
    an item without an id marks words but is not listed, and repeated items
    count once.  Each row is judged on its own.  A column ``overlap`` is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("overlap").withColumn("overlap", F.lit(None).cast(OVERLAP))
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    for i in range(passes):
        part = (benchmark.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == i)
                .select(F.col("item_id").cast("string").alias("item_id"), "text").distinct().toArrow())
        sought = spark.sparkContext.broadcast(
            benchmark_windows(part["item_id"].to_pylist(), part["text"].combine_chunks()))
        names = docs.columns
        docs = docs.mapInArrow(lambda batches, s=sought, n=names: _overlaps(batches, s.value, n), docs.schema)
        if i + 1 < passes:  # stored first, so that no task holds two parts of the benchmark
            checkpoint_dir(spark)
            docs = docs.checkpoint()
            sought.destroy()
    return docs


def remove_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose texts repeat no window of the benchmark."""
    return benchmark_overlap(docs, benchmark).where(F.size("overlap.spans") == 0).select(docs.columns)


def document_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document how many words repeat benchmark passages, and of which items."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = benchmark_overlap(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))
    longest = F.get("overlap.longest", 0)
    n_hit = F.aggregate("overlap.spans", F.lit(0).cast("long"), lambda total, span: total + span["n_words"])
    return found.select(
        "doc_id", F.col("overlap.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size("overlap.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "overlap.items").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), longest["item"].alias("longest_item"), longest["n_words"].alias("longest_words"),
        longest["first_word"].alias("longest_first_word"), longest["item_word"].alias("longest_item_word"))
