"""Words of whole Arrow text columns, found with array operations instead of one string at a time.

A ``Words`` holds the words of many texts in one byte buffer in which every
word is followed by one space.  Neighbouring words of a text are therefore
already joined by single spaces, and a run of words is one slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked on at once; a longer text is still taken whole.
SLICE_BYTES = 8 << 20


def _fold(separators: bytes) -> np.ndarray:
    """For each byte: itself, A-Z as lower case, separators as a space."""
    table = np.arange(256, dtype=np.uint8)
    table[ord("A"):ord("Z") + 1] += 32
    table[list(separators)] = 32
    return table


#: Words are what stands between ASCII white space.
WHITE_SPACE = _fold(b"\t\n\v\f\r ")
#: Words are ASCII letters and digits and everything outside ASCII.
ALPHANUMERIC = _fold(bytes(c for c in range(128) if not chr(c).isalnum()))


@dataclass
class Words:
    """Words of ``len(first) - 1`` texts, A-Z in lower case."""

    data: np.ndarray  # bytes of all words, each followed by a space
    ends: np.ndarray  # where in data the space after each word is
    first: np.ndarray  # number of the first word of each text, then the number of all words

    @property
    def starts(self) -> np.ndarray:
        return np.concatenate([[0], self.ends[:-1] + 1])[: len(self.ends)]

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.diff(self.first)

    def text_of(self, word: np.ndarray) -> np.ndarray:
        """The number of the text in which each numbered word stands."""
        return np.searchsorted(self.first, word, side="right") - 1

    def array(self) -> pa.Array:
        """The words as strings that keep the space after them; no bytes are copied."""
        offsets = np.concatenate([[0], self.ends + 1]).astype(np.int32)
        return pa.StringArray.from_buffers(len(self.ends), pa.py_buffer(offsets), pa.py_buffer(self.data))


def split_words(texts: pa.Array, fold: np.ndarray) -> Words:
    """Find the words of each text; a null text has none."""
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", "\n")
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    if not len(closed):
        return Words(np.zeros(0, np.uint8), np.zeros(0, np.int64), np.zeros(1, np.int64))
    width = np.int64 if pa.types.is_large_string(closed.type) else np.int32
    _, offsets, data = closed.buffers()
    offsets = np.frombuffer(offsets, width)[closed.offset:closed.offset + len(closed) + 1].astype(np.int64)
    folded = fold[np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]]]
    inside = folded != 32
    after = np.zeros_like(inside)  # the separator that follows a word
    after[1:] = inside[:-1] & ~inside[1:]
    first = np.searchsorted(np.flatnonzero(after), offsets - offsets[0])
    kept = folded[inside | after]
    return Words(kept, np.flatnonzero(kept == 32), first)


def word_lists(text: bytes, separators_to_spaces: bytes, piece: int = 4 << 20) -> Iterator[list[bytes]]:
    """The words of one text in order, in lists from pieces of about ``piece`` bytes that end between words.

    ``separators_to_spaces`` is a table for ``bytes.translate`` that turns all separators into spaces.
    """
    folded, at = text.translate(separators_to_spaces), 0
    while at < len(folded):
        to = folded.find(b" ", at + piece)
        to = len(folded) if to < 0 else to
        yield folded[at:to].split()
        at = to


def text_slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has at most ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        size = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False))
        at = 0
        while at < batch.num_rows:
            done = size[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(size, done + max_bytes, side="right")))
            yield batch.slice(at, to - at)
            at = to
