"""Log-probabilities of texts by a log-bilinear neural model and by word counts.

The neural model predicts the class of each word from the two words before it.
Frequent words are classes of their own; all others share a class with the
words that end alike, and the word within its class follows the corpus counts.
Every task trains the model on its own documents by noise-contrastive
estimation, and the weights are averaged.  As the model adds up what each
context word says, one matrix product normalises it for all pairs of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from premiumlake.llm.toxicity import in_fold
from premiumlake.llm.words import WHITE_SPACE, Words, split_words, text_slices
from premiumlake.sources.tables import checkpoint_dir

#: Words with a class of their own, for each fourth root of the different words.
OWN = 40
DIMENSIONS = 24
#: Most frequent words whose counts are sent to every task; the counts of all others are joined.
SENT_WORDS = 1 << 18
#: The documents are dealt to this many rounds of training, each starting from the last one's average.
ROUNDS = 2
BATCH, NOISE, RATE = 4096, 64, 0.1


@dataclass(frozen=True)
class Classes:
    """Numbers of the classes: ``own`` frequent words, the end of a text, and endings."""

    own: int

    @classmethod
    def of_vocabulary(cls, distinct: int) -> Classes:
        """More different words give more classes, by the fourth root, so that the table of all pairs stays in memory.

        That is 990 words with a class of their own at 370,000 different ones, and 4,000 at 100 million.
        """
        return cls(round(OWN * max(distinct, 1) ** 0.25))

    @property
    def end(self) -> int:
        return self.own

    @property
    def endings(self) -> int:
        return self.own * 3 // 5 + 1

    @property
    def count(self) -> int:
        return self.own + 1 + self.endings

    @property
    def start(self) -> int:
        """Stands before the first word; only ever a context."""
        return self.count


def word_classes(words: Words, frequent: pa.Array, classes: Classes) -> np.ndarray:
    """The class of every word; ``frequent`` has the words with a class of their own."""
    own = pc.fill_null(pc.index_in(words.array(), frequent), -1).to_numpy()
    length, mixed = words.ends - words.starts, np.zeros(len(words.ends), np.int64)
    for back in (1, 2, 3):
        letter = np.where(length >= back, words.data[np.maximum(words.ends - back, 0)], 0)
        mixed = mixed * 257 + letter
    return np.where(own >= 0, own, classes.end + 1 + mixed % classes.endings)


def with_contexts(words: Words, of: np.ndarray, classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Classes of all words and ends of texts, of what stands before each, and before that."""
    start = words.first[:-1] + np.arange(len(words.first) - 1)
    tokens = np.full(len(of) + len(start), classes.end)
    inside = np.ones(len(tokens), bool)
    inside[words.first[1:] + np.arange(len(start))] = False
    tokens[inside] = of
    last, before = np.roll(tokens, 1), np.roll(tokens, 2)
    last[start] = before[start] = classes.start
    before[np.minimum(start + 1, len(tokens) - 1)] = classes.start
    return tokens, last, before


@dataclass
class LogBilinear:
    """score(word | last, before) = (R[last] C1 + R[before] C2) . Q[word] + b[word]"""

    R: np.ndarray
    C1: np.ndarray
    C2: np.ndarray
    Q: np.ndarray
    b: np.ndarray

    @staticmethod
    def shapes(classes: int) -> tuple[tuple[int, ...], ...]:
        square = (DIMENSIONS, DIMENSIONS)
        return (classes + 1, DIMENSIONS), square, square, (classes, DIMENSIONS), (classes,)

    @classmethod
    def fresh(cls, share: np.ndarray) -> LogBilinear:
        """A model that predicts each class by its ``share`` whatever stands before."""
        rng = np.random.default_rng(0)
        r, q = (rng.normal(0, 0.1, cls.shapes(len(share))[i]) for i in (0, 3))
        return cls(r, np.eye(DIMENSIONS), np.eye(DIMENSIONS) * 0.5, q, np.log(share))

    @classmethod
    def unpack(cls, flat: np.ndarray) -> LogBilinear:
        shapes = cls.shapes((len(flat) - DIMENSIONS - 2 * DIMENSIONS ** 2) // (2 * DIMENSIONS + 1))
        at = np.cumsum([int(np.prod(s)) for s in shapes])[:-1]
        return cls(*(x.reshape(s) for x, s in zip(np.split(flat, at), shapes)))

    def pack(self) -> np.ndarray:
        return np.concatenate([x.ravel() for x in (self.R, self.C1, self.C2, self.Q, self.b)])

    def log_probabilities(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Tables A, B and Z: the log-probability of a word is A[last, word] + B[before, word] - Z[last, before]."""
        r, c1, c2, q, bias = (x.astype(np.float32) for x in (self.R, self.C1, self.C2, self.Q, self.b))
        a, b = r @ c1 @ q.T + bias, r @ c2 @ q.T
        top_a, top_b = a.max(axis=1, keepdims=True), b.max(axis=1, keepdims=True)
        z = np.exp(a - top_a) @ np.exp(b - top_b).T
        np.log(z, out=z)
        z += top_a
        z += top_b.T
        return a, b, z


class Trainer:
    """Noise-contrastive estimation with a learning rate for each weight."""

    def __init__(self, model: LogBilinear, share: np.ndarray, seed: int):
        self.weights = [x.astype(np.float32) for x in (model.R, model.C1, model.C2, model.Q, model.b)]
        self.squares = [np.full_like(x, 1e-3) for x in self.weights]
        self.share, self.noise = np.log(share * NOISE).astype(np.float32), np.cumsum(share / share.sum())
        self.random, self.seen = np.random.default_rng(seed), 0

    def learn(self, word: np.ndarray, last: np.ndarray, before: np.ndarray) -> None:
        for i in range(0, len(word), BATCH):
            self._step(word[i:i + BATCH], last[i:i + BATCH], before[i:i + BATCH])
        self.seen += len(word)

    def _step(self, word, last, before) -> None:
        r, c1, c2, q, b = self.weights
        classes = len(b)
        noise = np.minimum(np.searchsorted(self.noise, self.random.random(NOISE)), classes - 1)
        r1, r2, qw, qn = r[last], r[before], q[word], q[noise]
        context = r1 @ c1 + r2 @ c2
        # How much more each true word, and less each noise word, should be told from noise.
        true = 1 / (1 + np.exp(np.einsum("ij,ij->i", context, qw) + b[word] - self.share[word]))
        false = -1 / (1 + np.exp(self.share[noise] - context @ qn.T - b[noise]))
        pull = true[:, None] * qw + false @ qn
        place = np.arange(DIMENSIONS)

        def gather(index, rows, size):
            flat = (index[:, None] * DIMENSIONS + place).ravel()
            return np.bincount(flat, rows.ravel(), size * DIMENSIONS).reshape(size, DIMENSIONS)

        to_q = gather(np.concatenate([word, noise]), np.concatenate([true[:, None] * context, false.T @ context]), classes)
        to_r = gather(np.concatenate([last, before]), np.concatenate([pull @ c1.T, pull @ c2.T]), classes + 1)
        to_b = np.bincount(word, true, classes) + np.bincount(noise, false.sum(axis=0), classes)
        for weight, square, change in zip(self.weights, self.squares, (to_r, r1.T @ pull, r2.T @ pull, to_q, to_b)):
            change = (change / len(word)).astype(np.float32)
            square += change * change
            weight += RATE * change / np.sqrt(square)


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``count`` over all texts; the empty word counts the ends of texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            coded = split_words(batch["text"], WHITE_SPACE).array().dictionary_encode()
            words = pa.concat_arrays([pc.utf8_rtrim(coded.dictionary, " "), pa.array([""])])
            counts = np.append(np.bincount(coded.indices.to_numpy(), minlength=len(words) - 1), batch.num_rows)
            yield pa.RecordBatch.from_arrays([words, pa.array(counts, pa.int64())], ["word", "count"])

    return (docs.select("text").mapInArrow(count, "word string, count long")
            .groupBy("word").agg(F.sum("count").alias("count")))


@dataclass
class Scorer:
    """All that a task needs to score texts, but for the counts of rarer words."""

    model: np.ndarray
    words: pa.Array  # frequent words first, each with a space behind
    counts: np.ndarray
    end_count: int
    class_size: np.ndarray  # occurrences of a class's words, plus its words, plus 1
    classes: Classes

    @property
    def frequent(self) -> pa.Array:
        return self.words[:self.classes.own]


def _class_sizes(counts: DataFrame, frequent: pa.Array, classes: Classes) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences and distinct words of each class, over all counted words."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of, n = word_classes(split_words(batch["word"], WHITE_SPACE), frequent, classes), batch["count"].to_numpy()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(classes.count)), pa.array(np.bincount(of, n, classes.count)),
                 pa.array(np.bincount(of, minlength=classes.count).astype(float))], ["class", "n", "words"])

    sums = (counts.where("word <> ''").mapInArrow(add_up, "class long, n double, words double")
            .groupBy("class").agg(F.sum("n").alias("n"), F.sum("words").alias("words")).toArrow())
    found = np.zeros((2, classes.count))
    found[:, sums["class"].to_numpy()] = sums["n"].to_numpy(), sums["words"].to_numpy()
    return found[0], found[1]


def train_model(docs: DataFrame, counts: DataFrame) -> Scorer:
    """Fit the neural model on every text of ``docs``, whose words ``counts`` has."""
    # The lowest count that not too many words reach; there are far fewer counts than words.
    reached = F.sum("words").over(Window.orderBy(F.desc("count")))
    least = (counts.where("word <> ''").groupBy("count").agg(F.count("*").alias("words")).withColumn("reached", reached)
             .where(F.col("reached") <= SENT_WORDS).agg(F.min("count")).first()[0])
    sent = counts.where((F.col("word") != "") & (F.col("count") >= F.lit(least))).toArrow().sort_by(
        [("count", "descending"), ("word", "ascending")]).combine_chunks()
    words = pc.binary_join_element_wise(sent["word"], " ", "").combine_chunks() if sent.num_rows else pa.array([], pa.string())
    end = counts.where("word = ''").agg(F.sum("count")).first()[0] or 0
    classes = Classes.of_vocabulary(counts.count())
    n, distinct = _class_sizes(counts, words[:classes.own], classes)
    n[classes.end] = end
    share = (n + 0.5) / (n + 0.5).sum()
    model = LogBilinear.fresh(share).pack()
    for turn in range(ROUNDS):

        def train(batches: Iterator[pa.RecordBatch], model=model, frequent=words[:classes.own]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(LogBilinear.unpack(model), share, TaskContext.get().partitionId())
            for batch in text_slices(batches):
                found = split_words(batch["text"], WHITE_SPACE)
                trainer.learn(*with_contexts(found, word_classes(found, frequent, classes), classes))
            if trainer.seen:
                flat = np.concatenate([x.ravel() for x in trainer.weights]).astype(float)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(flat))), pa.array(flat * trainer.seen), pa.array(np.full(len(flat), float(trainer.seen)))],
                    ["place", "value", "seen"])

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        mean = (part.mapInArrow(train, "place long, value double, seen double").groupBy("place")
                .agg((F.sum("value") / F.sum("seen")).alias("value")).toArrow())
        if mean.num_rows:
            model = mean.sort_by("place")["value"].to_numpy()
    return Scorer(model, words, sent["count"].to_numpy(), end, n + distinct + 1, classes)


def score_texts(docs: DataFrame, counts: DataFrame, scorer: Scorer) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score`` of every row.

    Scores are log10 probabilities of the whole text and its end; ``base_score``
    takes each word by its count plus one.  Null and empty texts are an end
    alone.  Repeated rows are scored one by one.
    """
    spark = docs.sparkSession
    sent = spark.sparkContext.broadcast(scorer)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_tokens", "n_known", "base", "score", "word", "n"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, row = sent.value, TaskContext.get().partitionId() << 33
        a, b, z = LogBilinear.unpack(known.model).log_probabilities()
        log_count, log_end = np.log10(np.append(known.counts, 0) + 1.0), np.log10(known.end_count + 1.0)
        for batch in text_slices(batches):
            size = batch.num_rows
            words = split_words(batch["text"], WHITE_SPACE)
            strings = words.array()
            of_word = word_classes(words, known.frequent, known.classes)
            token, last, before = with_contexts(words, of_word, known.classes)
            chance = (a[last, token] + b[before, token] - z[last, before]) / np.log(10)
            text = np.repeat(np.arange(size), words.counts + 1)
            place = pc.fill_null(pc.index_in(strings, known.words), len(known.words)).to_numpy()
            owner, counted = np.repeat(np.arange(size), words.counts), log_count[place]
            within = np.where(of_word > known.classes.end, counted - np.log10(known.class_size[of_word]), 0.0)
            rare = np.flatnonzero(place == len(known.words))
            coded = strings.take(pa.array(rare)).dictionary_encode()
            pairs, times = np.unique(owner[rare] * max(len(coded.dictionary), 1) + coded.indices.to_numpy(), return_counts=True)
            of, word = np.divmod(pairs, max(len(coded.dictionary), 1))
            rows = row + np.arange(size)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows), batch["doc_id"], pa.array(words.counts + 1),
                pa.array(words.counts + (known.end_count > 0) - np.bincount(owner[rare], minlength=size)),
                pa.array(np.bincount(owner, counted, size) + log_end),
                pa.array(np.bincount(text, chance, size) + np.bincount(owner, within, size)),
                pa.array([f" {x}" for x in rows.tolist()], pa.string()),  # no word has a space, so nothing is joined
                pa.nulls(size, pa.int64())], names)
            yield pa.RecordBatch.from_arrays([
                pa.array(rows[of]), pa.nulls(len(of), batch["doc_id"].type), *(pa.nulls(len(of), pa.int64()) for _ in range(2)),
                *(pa.nulls(len(of), pa.float64()) for _ in range(2)),
                pc.utf8_rtrim(coded.dictionary, " ").take(pa.array(word)), pa.array(times.astype(np.int64))], names)
            row += size

    scored = docs.select("doc_id", "text").mapInArrow(
        score, f"row long, doc_id {id_type}, n_tokens long, n_known long, base double, score double, word string, n long")
    rarer = F.coalesce(F.sum(F.col("n") * F.log10(F.col("count") + 1)), F.lit(0.0))
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    return (scored.join(counts, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_tokens").alias("n_tokens"),
        (F.max("n_known") + F.coalesce(F.sum(F.when(F.col("count") > 0, F.col("n"))), F.lit(0))).alias("n_known"),
        (F.max("base") + rarer - F.max("n_tokens") * F.log10(F.lit(total + distinct + 1.0))).alias("base_score"),
        (F.max("score") + rarer).alias("score"))
        .withColumn("train_tokens", F.lit(total).cast("long")).drop("row"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document with a model that a seventh of them is held out of."""
    checkpoint_dir(spark)
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    training = docs.where(~in_fold("doc_id", 7, 2))
    counts = count_words(training).checkpoint()
    return score_texts(docs, counts, train_model(training, counts)).select(
        "doc_id", in_fold("doc_id", 7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
