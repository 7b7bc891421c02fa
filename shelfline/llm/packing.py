"""Packing tokenized examples into training sequences.

Each task packs the documents it reads, so nothing is shuffled and memory
holds one pool of examples.  An example makes three demands: tokens, one
segment, and loss-bearing tokens (all but those of its prompt).  A sequence
is filled by taking, again and again, the example whose demands have the
largest dot product with the room that is left, each measured as a share of
its limit.  When nothing fits whole, the best example is cut to fill the gap
and its rest goes back to the pool, so sequences end nearly full.  What a
task has left at its end is cut into sequences whose lengths are powers of
two, which need no padding.  So is a sequence of short examples that has all
the segments it may have before it is full.

Repeated rows are packed each time; a NULL text holds only the end id.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from shelfline.llm.tokens import parts, word_tokenizer

END_ID = 2
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold, and how examples are pooled and cut."""

    tokens: int = 4096
    segments: int = 256
    loss_tokens: int = 4096
    #: Tokens that a pool gathers before sequences are made of it.
    pool_tokens: int = 2_000_000
    #: Examples at which it does so too, as each choice looks at all of them.
    pool_examples: int = 10_000
    #: Shorter gaps stay as padding.
    least_piece: int = 16


class Pool:
    """Examples waiting in one task: intervals of their documents' ids."""

    def __init__(self, limits: Limits):
        self.limits = limits
        self.docs: list[tuple] = []  # id, all ids, prompt tokens
        self.first: list[int] = []  # of each example, where it starts in its document
        self.size, self.loss = np.zeros(1024, np.int64), np.zeros(1024, np.int64)
        self.tokens = 0

    def _set(self, i: int, first: int) -> None:
        """Example ``i`` is its document from ``first`` on."""
        _, ids, prompt = self.docs[i]
        self.first[i] = first
        self.tokens += len(ids) - first - int(self.size[i])
        self.size[i], self.loss[i] = len(ids) - first, len(ids) - max(first, min(prompt, len(ids)))

    def add(self, doc_id: int | None, ids: np.ndarray, prompt: int) -> None:
        i = len(self.docs)
        if i == len(self.size):
            self.size, self.loss = (np.concatenate((x, np.zeros_like(x))) for x in (self.size, self.loss))
        self.docs.append((doc_id, ids, prompt))
        self.first.append(0)
        self._set(i, 0)

    def _fill(self, tokens: int) -> list[tuple[int, int, int]]:
        """Examples and intervals for one sequence of up to ``tokens`` tokens, taken from the pool."""
        cap, n = self.limits, len(self.docs)
        room, segments, loss, taken = tokens, cap.segments, cap.loss_tokens, []
        size, bears = self.size[:n], self.loss[:n]
        while room and segments and self.tokens:
            score = size * (room / cap.tokens**2) + bears * (loss / cap.loss_tokens**2) + segments / cap.segments**2
            fits = (size > 0) & (size <= room) & (bears <= loss)
            whole = bool(fits.any())
            i = int(np.argmax(np.where(fits if whole else size > 0, score, -1.0)))
            first, length = self.first[i], int(size[i])
            if not whole:
                prompt_left = max(0, min(self.docs[i][2], len(self.docs[i][1])) - first)
                length = min(length, room, prompt_left + loss)
                if length < (cap.least_piece if tokens == cap.tokens else 1):
                    break
            before = int(bears[i])
            self._set(i, first + length)
            taken.append((i, first, length))
            room, segments, loss = room - length, segments - 1, loss - (before - int(self.loss[i]))
        return taken if segments or not room else self._shorten(taken, tokens - room)

    def _shorten(self, taken: list[tuple[int, int, int]], tokens: int) -> list[tuple[int, int, int]]:
        """What fills the greatest power of two; the pool gets the rest back."""
        excess = tokens - (1 << (tokens.bit_length() - 1))
        while excess:
            i, first, length = taken.pop()
            kept = max(length - excess, 0)
            self._set(i, first + kept)
            excess -= length - kept
            if kept:
                taken.append((i, first, kept))
        return taken

    def sequences(self, last: bool) -> Iterator[list[tuple[int, int, int]]]:
        """Sequences of what the pool holds; unless ``last``, until it is half empty."""
        least = 0 if last else self.tokens // 2
        while self.tokens > least:
            full = self.tokens >= self.limits.tokens
            yield self._fill(self.limits.tokens if full else 1 << (self.tokens.bit_length() - 1))
        live = [i for i in range(len(self.docs)) if self.size[i]]
        docs, first = self.docs, self.first
        self.docs, self.first, self.tokens = [], [], 0
        self.size[:], self.loss[:] = 0, 0
        for j, i in enumerate(live):
            self.docs.append(docs[i])
            self.first.append(0)
            self._set(j, first[i])


def _pack(batches: Iterable[pa.RecordBatch], tokenizer_path: str, limits: Limits) -> Iterator[pa.RecordBatch]:
    tokenizer, pool = word_tokenizer(tokenizer_path), Pool(limits)
    number = TaskContext.get().partitionId() << 40
    names = [part.split()[0] for part in PIECES.split(", ")]

    def rows(last: bool) -> pa.RecordBatch:
        nonlocal number
        out = []
        for taken in pool.sequences(last):
            offset = 0
            for i, first, length in taken:
                doc_id, ids, prompt = pool.docs[i]
                crc = zlib.crc32(ids[first:first + length].astype("<u4").tobytes())
                loss = max(0, first + length - max(first, min(prompt, len(ids))))
                out.append((doc_id, first, length, crc, len(ids), number, offset, loss))
                offset += length
            number += 1
        columns = list(zip(*out)) or [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in parts(batches):
        doc_ids, texts, prompts = (batch.column(i) for i in range(3))
        ids, bounds = tokenizer.encode(texts)
        prompt_ids = np.diff(tokenizer.encode(prompts)[1]) if prompts.null_count < len(prompts) else np.zeros(len(texts), np.int64)
        for i, doc_id in enumerate(doc_ids.to_pylist()):
            pool.add(doc_id, np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(END_ID)), int(prompt_ids[i]))
            if pool.tokens >= limits.pool_tokens or len(pool.docs) >= limits.pool_examples:
                yield rows(False)
    yield rows(True)


def pack(docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), prompt: str | None = None) -> DataFrame:
    """One row per piece: a run of one document's ids at an offset of a sequence.

    ``docs`` has ``doc_id`` and ``text``; column ``prompt``, if named, holds
    the start of the text that bears no loss.  A document's ids end with
    ``END_ID``.  ``ids_crc32`` is the checksum of the piece's ids as
    little-endian 32-bit numbers.
    """
    slim = docs.select(F.col("doc_id").cast("long"), "text",
                       (F.col(prompt) if prompt else F.lit(None)).cast("string").alias("prompt"))
    return slim.mapInArrow(lambda batches: _pack(batches, tokenizer_path, limits), PIECES)
