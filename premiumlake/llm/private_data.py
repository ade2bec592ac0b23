"""Find e-mail and IP addresses, card and phone numbers, also where the patterns for them fail.

Patterns and check digits find the plain cases.  A skip-chain conditional random
field over the number-like tokens of a document then labels the others: a token's
shape, the tokens next to it and equal or similar tokens anywhere in the document
vote for its label, and messages between them are passed until all agree.  So a
phone number without its country code is found if the full number stands elsewhere.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from premiumlake.llm.words import text_slices
from premiumlake.sources.tables import checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
NOTHING = len(KINDS)
LABELS = NOTHING + 1

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# None of these tries a long run of characters more than once, however the text goes on.
AT_HOST = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
DOTTED = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
SPACED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
PLUS_DIGITS = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: What stands between white space and has a digit or one of @ . _
TOKEN = re.compile(r"(?<!\S)[^\s0-9@._]*+[0-9@._]\S*+")
EDGES = "\"'`´#$%&*!?.,;:<>[]{}=/\\|~^_-"
NOT_DIGITS = re.compile("[^0-9]+")

#: Token shapes are hashed to so many numbers.
SHAPES = 4096
#: The model is fitted on so many tokens that have a label and as many that have none, at most.
MAX_TRAINING_TOKENS = 8_000
#: A token gets a label that is at least so likely.
LEAST_CHANCE = 0.75
PASSES = 20

Span = tuple[int, int, int]  # kind, start, end


def passes_luhn(digits: str) -> bool:
    doubled = sum(2 * d - 9 * (d > 4) for d in map(int, digits[-2::-2]))
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """What the patterns and their checks find, by kind and start."""
    found, end = [], 0
    for match in AT_HOST.finditer(text):
        start = at = match.start()
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at:
            end = match.end()
            found.append((0, start, end))
    for match in DOTTED.finditer(text):
        parts = [part.lstrip("0") for part in match[0].split(".")]
        if all(len(part) < 3 or len(part) == 3 and part <= "255" for part in parts):
            found.append((1, *match.span()))
    for match in SPACED_DIGITS.finditer(text):
        digits = NOT_DIGITS.sub("", match[0]) if match.end() - match.start() >= 13 else ""
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((2, *match.span()))
    for match in PLUS_DIGITS.finditer(text):
        if 9 <= len(NOT_DIGITS.sub("", match[0])) <= 15:
            found.append((3, *match.span()))
    return found


@dataclass
class Tokens:
    """Number-like tokens of several texts, the labels that patterns give them, and links between them."""

    text: list[int] = field(default_factory=list)
    start: list[int] = field(default_factory=list)
    end: list[int] = field(default_factory=list)
    shape: list[int] = field(default_factory=list)
    label: list[int] = field(default_factory=list)  # NOTHING where no pattern fits
    next: list[tuple[int, int]] = field(default_factory=list)  # neighbours in the text
    alike: list[tuple[int, int]] = field(default_factory=list)  # equal or similar tokens

    def add(self, number: int, text: str, spans: list[Span]) -> None:
        """Add the tokens of one text.

        Each token is linked to the first similar one that a pattern labels, or
        else to the one before, so there are never more links than tokens.
        """
        by_start, at, before = sorted((start, end, kind) for kind, start, end in spans), 0, -1
        tokens = []
        for match in TOKEN.finditer(text):
            core = match[0].strip(EDGES)
            if core.endswith(")") and "(" not in core:
                core = core[:-1].rstrip(EDGES)
            if not core or core.isalpha():
                continue
            start = match.start() + match[0].index(core)
            end = start + len(core)
            while at < len(by_start) and by_start[at][1] <= start:
                at += 1
            label = by_start[at][2] if at < len(by_start) and by_start[at][0] < end else NOTHING
            tokens.append((start, end, core, label))
        first: dict[str, int] = {}
        for wanted in (True, False):  # labelled tokens come first
            for i, (_, _, core, label) in enumerate(tokens, len(self.text)):
                key = similar_key(core)
                if key and (label != NOTHING) == wanted:
                    if key in first:
                        self.alike.append((first[key], i))
                    if wanted:
                        first.setdefault(key, i)
                    elif key not in first or tokens[first[key] - len(self.text)][3] == NOTHING:
                        first[key] = i
        for start, end, core, label in tokens:
            i = len(self.text)
            if before >= 0 and not text[before:start].strip(EDGES + " ()") and start - before <= 3:
                self.next.append((i - 1, i))
            before = end
            self.text.append(number)
            self.start.append(start)
            self.end.append(end)
            self.shape.append(token_shape(core))
            self.label.append(label)


def similar_key(token: str) -> str | None:
    """Tokens with the same key are similar: the last seven digits of numbers, else what stands before an @."""
    digits = NOT_DIGITS.sub("", token)
    if any(c.isalpha() for c in token):
        name = token.lower().split("@")[0]
        return name if len(name) > 4 else None
    return digits[-7:] if len(digits) >= 7 else None


LETTERS = re.compile(r"[^\W\d_]+")
DIGIT = re.compile("[0-9]")


def token_shape(token: str) -> int:
    """The number of a token's shape: its signs, how many digits in a row, and whether its check digit is right."""
    shape = DIGIT.sub("9", LETTERS.sub("a", token[:64]))
    if len(token) >= 13 and 13 <= len(digits := NOT_DIGITS.sub("", token)) <= 19:
        shape += " right" if passes_luhn(digits) else " wrong"
    return crc32(shape.encode()) % SHAPES


@dataclass
class LabelModel:
    """What a shape says for each label, and how strongly neighbours and similar tokens agree."""

    shapes: np.ndarray = field(default_factory=lambda: np.zeros((SHAPES, LABELS)))
    bias: np.ndarray = field(default_factory=lambda: np.zeros(LABELS))
    next: float = 1.0
    alike: float = 4.0


def token_rows(tokens: Tokens) -> np.ndarray:
    """Training rows: label, shape, and labels of the tokens before, behind and two similar ones (-1: none).

    A token without a label teaches that its shape is nothing, unless a similar token makes that doubtful.
    """
    label = np.array(tokens.label, np.int64)
    around = np.full((4, len(label)), -1)
    for links, (a, b) in ((tokens.next, (0, 1)), (tokens.alike, (2, 3))):
        if links:
            one, other = np.array(links).T
            around[a, other], around[b, one] = label[one], label[other]
    sure = (label != NOTHING) | (around[2:] < 0).all(axis=0)
    around[2:][around[2:] == NOTHING] = -1  # as doubtful for others
    return np.stack([label, np.array(tokens.shape, np.int64), *around])[:, sure]


def fit_labels(rows: np.ndarray, steps: int = 300, rate: float = 0.1) -> LabelModel:
    """Fit the model so that each row's label is likely given all others; labelled and other rows weigh the same.

    Every labelled row with a similar token also counts with its shape hidden,
    so that the model learns to trust similar tokens.  With no labelled rows
    nothing gets a label.
    """
    model = LabelModel()
    label, shape, around = rows[0], rows[1], rows[2:]
    if not (label != NOTHING).any():
        model.bias[NOTHING] = 30.0
        return model
    hidden = (label != NOTHING) & (around[2:] >= 0).any(axis=0)
    label, around = np.append(label, label[hidden]), np.hstack([around, around[:, hidden]])
    seen = np.append(np.ones(len(shape)), np.zeros(hidden.sum()))
    shape = np.append(shape, shape[hidden])
    weight = np.where(label == NOTHING, 0.5 / max((label == NOTHING).sum(), 1), 0.5 / (label != NOTHING).sum())
    votes = [(np.arange(LABELS) == x[:, None]).astype(float) for x in around]
    beside, alike = votes[0] + votes[1], votes[2] + votes[3]
    prior, pull = LabelModel(), 1e-5  # weights are drawn towards those of an unfitted model
    true = np.arange(LABELS) == label[:, None]
    squares = [np.full_like(model.shapes, 1e-8), np.full(LABELS, 1e-8), 1e-8, 1e-8]
    for _ in range(steps):
        score = model.shapes[shape] * seen[:, None] + model.bias + model.next * beside + model.alike * alike
        chance = np.exp(score - score.max(axis=1, keepdims=True))
        error = (true - chance / chance.sum(axis=1, keepdims=True)) * weight[:, None]
        to_shapes = np.stack([np.bincount(shape, error[:, k] * seen, SHAPES) for k in range(LABELS)], axis=1)
        steps_up = [to_shapes - pull * model.shapes, error.sum(axis=0) - pull * model.bias,
                    (error * beside).sum() - pull * (model.next - prior.next),
                    (error * alike).sum() - pull * (model.alike - prior.alike)]
        squares = [s + g * g for s, g in zip(squares, steps_up)]
        moves = [rate * g / np.sqrt(s) for s, g in zip(squares, steps_up)]
        model.shapes, model.bias = model.shapes + moves[0], model.bias + moves[1]
        model.next, model.alike = float(model.next + moves[2]), float(model.alike + moves[3])
    return model


def label_chances(tokens: Tokens, model: LabelModel) -> np.ndarray:
    """The chance of each label for each token, by messages along all links; pattern labels are certain."""
    label = np.array(tokens.label, np.int64)
    own = model.shapes[np.array(tokens.shape, np.int64)] + model.bias
    own[label != NOTHING] = np.where(np.arange(LABELS) == label[label != NOTHING, None], 0.0, -30.0)
    links = np.array(tokens.next + tokens.alike, np.int64).reshape(-1, 2)
    strength = np.repeat([model.next, model.alike], [len(tokens.next), len(tokens.alike)])
    source, target = np.concatenate([links, links[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(links))  # the message the other way
    agree = np.expm1(np.tile(strength, 2))[:, None]
    message = np.zeros((len(source), LABELS))

    def heard():
        return own + np.stack([np.bincount(target, message[:, k], len(own)) for k in range(LABELS)], axis=1)

    for _ in range(PASSES if len(links) else 0):
        told = heard()[source] - message[back]
        told = np.exp(told - told.max(axis=1, keepdims=True))
        fresh = np.log(told.sum(axis=1, keepdims=True) + agree * told)
        message = (message + fresh - fresh.max(axis=1, keepdims=True)) / 2
    score = heard() if len(links) else own
    chance = np.exp(score - score.max(axis=1, keepdims=True))
    return chance / chance.sum(axis=1, keepdims=True)


def added_spans(tokens: Tokens, model: LabelModel) -> list[tuple[int, Span]]:
    """Text number and span of what the model labels beside the patterns; parts of one phone number are joined."""
    if not tokens.text:
        return []
    chance = label_chances(tokens, model)
    best = chance.argmax(axis=1)
    new = (np.array(tokens.label) == NOTHING) & (best != NOTHING) & (chance.max(axis=1) >= LEAST_CHANCE)
    joined, found = {b for a, b in tokens.next}, []
    for i in np.flatnonzero(new):
        kind, start = int(best[i]), tokens.start[i]
        if KINDS[kind] == "phone" and i in joined and new[i - 1] and best[i - 1] == kind:
            start = found.pop()[1][1]
        found.append((tokens.text[i], (kind, start, tokens.end[i])))
    return found


def _tokens_of(batch: pa.RecordBatch) -> tuple[Tokens, dict[int, list[Span]]]:
    """Tokens and pattern spans of the batch's texts, by row; most texts have no digit or @ at all."""
    tokens, spans = Tokens(), {}
    some = pc.fill_null(pc.match_substring_regex(batch["text"], "[0-9@]"), False).to_numpy(zero_copy_only=False)
    for i in np.flatnonzero(some).tolist():
        text = batch["text"][i].as_py()
        spans[i] = pattern_spans(text)
        tokens.add(i, text, spans[i])
    return tokens, spans


def train_labels(docs: DataFrame, max_tokens: int = MAX_TRAINING_TOKENS) -> LabelModel:
    """Fit the model on tokens of ``docs``, labelled by the patterns; those with the smallest hashes are taken."""
    names = ["label", "shape", "before", "behind", "alike_a", "alike_b"]

    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = token_rows(_tokens_of(batch)[0])
            order = np.array([crc32(row.tobytes(), i) for i, row in enumerate(rows.T)], np.int64)
            # No more of either sort can be among the smallest of all.
            kept = [np.flatnonzero(sort)[np.argsort(order[sort], kind="stable")[:max_tokens]]
                    for sort in (rows[0] == NOTHING, rows[0] != NOTHING)]
            kept = np.concatenate(kept)
            yield pa.RecordBatch.from_arrays([pa.array(order[kept]), *(pa.array(row[kept]) for row in rows)], ["order", *names])

    checkpoint_dir(docs.sparkSession)
    rows = docs.select("text").mapInArrow(rows_of, ", ".join(f"{c} long" for c in ["order", *names])).checkpoint()
    found = [rows.where(sort).orderBy("order", *names).limit(max_tokens).select(names).toArrow()
             for sort in (F.col("label") == NOTHING, F.col("label") != NOTHING)]
    return fit_labels(np.stack([pa.concat_tables(found)[c].to_numpy() for c in names]))


SPAN_TYPE = "array<struct<kind:string,start:long,end:long,by_pattern:boolean>>"


def find_private(docs: DataFrame, model: LabelModel) -> DataFrame:
    """``docs`` with ``private``: kind, start, end and whether a pattern found it, of all personal data in each text.

    Places count characters from 0, without the end.  Spans are in order of kind
    and start; spans of different kinds can overlap.  Null and empty texts have
    none.  Repeated rows stay and agree; a column of that name is replaced.
    """
    docs = docs.drop("private")
    schema = T.StructType([*docs.schema.fields, T.StructField("private", T._parse_datatype_string(SPAN_TYPE))])
    arrow_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            tokens, spans = _tokens_of(batch)
            rows: list[list] = [[] for _ in range(batch.num_rows)]
            for i, by_pattern in spans.items():
                rows[i] += [(*span, True) for span in by_pattern]
            for i, span in added_spans(tokens, model):
                rows[i].append((*span, False))
            values = [[dict(zip(("kind", "start", "end", "by_pattern"), (KINDS[kind], *rest))) for kind, *rest in sorted(row)]
                      for row in rows]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(values, arrow_type)], schema.names)

    return docs.mapInArrow(find, schema)


def mask_private(docs: DataFrame, model: LabelModel) -> DataFrame:
    """``docs`` with every found span of ``text`` replaced by its kind in angle brackets; null texts stay null."""
    found = find_private(docs, model)
    # From the last span to the first, so that earlier places stay true; a span that reaches into one done before is cut there.
    cut = F.aggregate(
        F.sort_array(F.transform("private", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))), False),
        F.struct(F.col("text").alias("head"), F.lit("").alias("tail")),
        lambda done, s: F.struct(
            F.substring(done["head"], F.lit(1), s["start"].cast("int")).alias("head"),
            F.concat(F.lit("<"), s["kind"], F.lit(">"),
                     F.substring(done["head"], (s["end"] + 1).cast("int"), F.length(done["head"])), done["tail"]).alias("tail")))
    return found.withColumn("text", F.concat(cut["head"], cut["tail"])).select(docs.columns)


def document_private_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    found = find_private(docs, train_labels(docs))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    by_pattern = F.filter("private", lambda s: s["by_pattern"])
    kinds = F.transform(by_pattern, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_pattern), 256).alias("base_sha256"), listed(F.col("private")).alias("spans"))
