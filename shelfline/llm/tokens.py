"""Token ids of many texts at once, inside tasks."""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Distinct words whose ids a worker remembers; then it forgets those that its latest texts lack.
REMEMBERED = 300_000
#: Bytes of text that are tokenized at once.
PART_BYTES = 1_500_000
_LETTERS = frozenset("abcdefghijklmnopqrstuvwxyz")


class WordTokenizer:
    """Ids by a tokenizer that ignores case and white space and never looks past a word.

    A text's ids are then those of its space-separated pieces in order, so
    each distinct piece is tokenized once; a comma or full stop that ends a
    word is a piece of its own.  Only special tokens depend on case: texts that
    may hold one keep theirs.  Words of plain letters go straight to the model
    if the steps before it leave letters alone.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        before, split, letters = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer, "".join(sorted(_LETTERS))
        self._letters_stay = ((before is None or before.normalize_str(letters) == letters)
                              and (split is None or [text for text, _ in split.pre_tokenize_str(letters)] == [letters]))
        self._known: dict[str, bytes] = {}
        self._stops = self._bytes([",", "."])

    def _bytes(self, pieces: list[str]) -> dict[str, bytes]:
        plain = {p for p in pieces if p.isascii() and p.isalpha() and p.islower()} if self._letters_stay else set()
        model, others = self._tokenizer.model, [p for p in pieces if p not in plain]
        found = {p: array("I", [token.id for token in model.tokenize(p)]).tobytes() for p in plain}
        for at in range(0, len(others), 5_000):
            encoded = self._tokenizer.encode_batch_fast(others[at:at + 5_000], add_special_tokens=False)
            found.update((p, array("I", out.ids).tobytes()) for p, out in zip(others[at:], encoded))
        return found

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` (strings, NULL as empty) in one array, and where each text's begin and end in it."""
        texts = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        folded, data = pc.ascii_lower(texts), texts.buffers()[2]
        if data is not None and b"<|" in data.to_pybytes():
            folded = pc.if_else(pc.match_substring(texts, "<|"), texts, folded)
        pieces = pc.split_pattern(folded, " ")
        coded = pieces.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist()
        stops = [p[-1] if p[-1:] in self._stops and p[-2:-1] in _LETTERS else "" for p in distinct]
        bare = [p[:-1] if stop else p for p, stop in zip(distinct, stops)]
        needed = set(bare)
        fresh = list(needed.difference(self._known))
        if len(self._known) + len(fresh) > REMEMBERED:
            self._known = {p: self._known[p] for p in needed.intersection(self._known)}
        self._known.update(self._bytes(fresh))
        ids = [self._known[p] + self._stops[stop] if stop else self._known[p] for p, stop in zip(bare, stops)]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        starts = np.concatenate(([0], np.cumsum(sizes)))[:-1]
        order = coded.indices.to_numpy(zero_copy_only=False)
        each = sizes[order]
        ends = np.concatenate(([0], np.cumsum(each)))
        shift = np.repeat(starts[order] - ends[:-1], each)
        bounds = pieces.offsets.to_numpy() - (pieces.offsets[0].as_py() if len(pieces.offsets) else 0)
        return np.frombuffer(b"".join(ids), np.uint32)[shift + np.arange(len(shift))], ends[bounds]


def parts(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in batches small enough to tokenize in little memory."""
    for batch in batches:
        at = 0
        while at < len(batch):
            part = batch.slice(at, rows)
            while len(part) > 1 and part.nbytes > PART_BYTES:
                part = part.slice(0, len(part) // 2)
            yield part
            at += len(part)


@lru_cache(maxsize=2)
def word_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each worker process, with a single thread, as Spark runs a task on each core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if not Path(path).is_file():
        raise FileNotFoundError(f"no tokenizer file at {path}")
    return WordTokenizer(path)
