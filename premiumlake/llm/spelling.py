"""Find words that differ by one letter, and lead rare spellings to frequent ones.

Every word is a path in a trie, and read backwards in a second one.  The letters
before a place lead to a node of the first, those behind it to a node of the
second.  Two words of which one letter is replaced have the same pair of nodes
around it; a word that lacks a letter has, at that place, the pair that lies
around the letter in the fuller word.  So equal pairs of numbers give all neighbours.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from premiumlake.llm.words import text_slices, word_lists
from premiumlake.sources.tables import checkpoint_dir

#: Letters are A-Z, a-z and the characters from U+00C0 to U+00FF; A-Z become lower case, all else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
LEAST_LETTERS, LEAST_TIMES = 6, 5
#: A word's form occurs at least so many times as often.
FORM_RATIO = 5
#: Different words that a task counts before it hands them on.
HELD_WORDS = 1 << 19


def count_words(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES) -> DataFrame:
    """``word`` and ``n`` of all words in ``docs`` with enough letters and occurrences."""

    def batch_of(found: Counter[bytes]) -> pa.RecordBatch:
        words = [word.decode("latin-1") for word in found]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in text_slices(batches):
            for text in batch["text"]:
                # One byte a character; those beyond U+00FF become question marks.
                for words in word_lists((text.as_py() or "").encode("latin-1", "replace"), LETTERS):
                    found.update(word for word in words if len(word) >= least_letters)
            if len(found) > HELD_WORDS:
                yield batch_of(found)
                found.clear()
        yield batch_of(found)

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times))


#: What an entry's pair of nodes leaves out of its word: nothing, a letter, or a letter unlike the one before it.
WHOLE, REPEATED, FIRST = 0, 1, 2


def node_pairs(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each place in each word: number of the word, nodes before and behind, and what is left out.

    A node's number is worked out from the letters that lead to it, so equal
    paths have equal numbers everywhere and no table of nodes is needed.
    """
    text = "".join(words.to_pylist())
    letters = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)
    length = np.array([len(word) for word in words.to_pylist()], np.int64)
    start = np.cumsum(length) - length
    of = np.repeat(np.arange(len(length)), length)
    at = np.arange(len(letters)) - start[of]
    power = np.cumprod(np.full(max(length.max(initial=0), 1), 0x9E3779B97F4A7C15, np.uint64))
    letters_mixed = (letters + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    letters_mixed ^= letters_mixed >> np.uint64(31)
    zero = np.zeros(1, np.uint64)
    forward = np.concatenate([zero, np.cumsum(letters_mixed * power[at])])
    backward = np.concatenate([zero, np.cumsum(letters_mixed * power[length[of] - 1 - at])])

    def nodes(word, before, behind):
        """Numbers of the nodes reached by ``before`` letters, and by all from ``behind`` on."""
        first, end = start[word], start[word] + length[word]
        return (forward[first + before] - forward[first]).view(np.int64), (backward[end] - backward[first + behind]).view(np.int64)

    place = np.arange(len(letters) + len(length))  # a word has one place more than letters
    word = np.repeat(np.arange(len(length)), length + 1)
    inside = place - start[word] - word
    unlike = np.ones(len(letters), bool)
    unlike[1:] = (letters[1:] != letters[:-1]) | (at[1:] == 0)
    left_out = np.where(unlike, FIRST, REPEATED)
    skipped, whole = nodes(of, at, at + 1), nodes(word, inside, inside)
    return (np.concatenate([of, word]), np.concatenate([skipped[0], whole[0]]), np.concatenate([skipped[1], whole[1]]),
            np.concatenate([left_out, np.full(len(word), WHOLE)]))


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Pairs of ``id`` and ``near_id`` (both ways) of words that one inserted, deleted or replaced letter turns into each other.

    ``vocabulary`` has an ``id`` for each different ``word``.  A pair of nodes
    belongs to no more words than there are letters, so the lists stay short.
    """

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            word, before, behind, left_out = node_pairs(batch["text"])
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(word)), pa.array(before), pa.array(behind), pa.array(left_out.astype(np.int8))],
                ["id", "before", "behind", "left_out"])

    entries = vocabulary.select("id", F.col("word").alias("text")).mapInArrow(
        pairs, "id long, before long, behind long, left_out byte")
    shared = (entries.groupBy("before", "behind").agg(F.collect_list(F.struct("id", "left_out")).alias("words"))
              .where(F.size("words") > 1))
    both = shared.select(F.explode("words").alias("a"), "words").select("a", F.explode("words").alias("b"))
    # Of equal letters in a row only the first counts as left out, so that each pair of words is found once.
    a, b = F.col("a.left_out"), F.col("b.left_out")
    linked = ((a != WHOLE) & (b != WHOLE)) | ((a == WHOLE) & (b == FIRST)) | ((a == FIRST) & (b == WHOLE))
    found = both.where((F.col("a.id") != F.col("b.id")) & linked).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("near_id")).distinct()
    # Different paths could share a number by chance, so the words themselves decide.
    a, b = (vocabulary.select(F.col("id").alias(i), F.col("word").alias(w)) for i, w in (("id", "_a"), ("near_id", "_b")))
    return (found.join(a, "id").join(b, "near_id").where(F.levenshtein("_a", "_b", 1) == 1).select("id", "near_id"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for rows of ``word`` and ``form``: the last word that the forms lead to."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # each pass doubles how far a root lies, and forms grow by FORM_RATIO from step to step
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next").checkpoint()
        roots = moved.select("word", "root")
        if moved.where("next IS NOT NULL").isEmpty():
            return roots


def spelling_variants(docs: DataFrame) -> DataFrame:
    """Each frequent ``word`` of ``docs`` with the ``form`` it is a rarer spelling of, and the ``root`` of these.

    The form is the most frequent word that differs by one letter (ties: the
    smaller word), if it is FORM_RATIO times as frequent; ``n``, ``n_near`` and
    ``form_n`` are the word's occurrences, its neighbours and the form's
    occurrences.  Texts that are null or without letters have no words; repeated
    rows count each time.  Other columns than ``text`` are not read.
    """
    checkpoint_dir(docs.sparkSession)
    words = count_words(docs).withColumn("id", F.monotonically_increasing_id()).checkpoint()
    near = words.select(F.col("id").alias("near_id"), F.struct((-F.col("n")).alias("order"), "word", "n").alias("near"))
    best = (near_words(words).join(near, "near_id").groupBy("id")
            .agg(F.count("*").alias("n_near"), F.min("near").alias("near")))
    is_form = F.col("near.n") >= FORM_RATIO * F.col("n")
    found = words.join(best, "id", "left").select(
        "word", F.when(is_form, F.col("near.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("near.n")).alias("form_n")).checkpoint()
    roots = follow_forms(found.where("form IS NOT NULL"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
