"""Passages of 50 words or more that an earlier document has too, found by recompression.

Texts are compressed in rounds.  A round names each run of equal symbols and
then each pair of neighbours whose first belongs to one half of all symbols and
whose second to the other.  Names are hashes of what they stand for, so all
tasks give equal text equal names without asking each other.  What becomes of a
symbol depends on its close neighbours only, which a symbol's ``low`` and
``high`` word record.  So wherever a window of ``WINDOW`` words stands, the same symbols lie
inside it, its edges apart.

A window is owned by the high-level symbol in it with the least hash (by a word, if
none fits, as in one word repeated).  Neighbouring windows of one owner form a
run.  Windows can only be equal if their owners are, so symbols that one
document alone has settle most text at once.  Equal runs are settled as a whole.
Different runs of one symbol can share a window only if they agree on half of
the words around it, left or right.  The first document of each run that agrees
with another so far gives its windows, and these are compared one by one, by
128 bits of hashes in all.

Documents are told apart by ``doc_id`` and text; repeated rows get the same
result and lose nothing to each other, nor do different texts of one id.
Documents without an id come after all others.  NULL texts have no words.  Extra
columns are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from shelfline.llm.columns import whole_text
from shelfline.llm.shingles import mixed, text_bytes, word_hashes
from shelfline.session import work_root

#: Words in a window.
WINDOW = 50
#: Rounds of naming, after which a symbol stands for about six words.
ROUNDS = 6
#: Id by which documents without one are ordered.
_LAST = (1 << 63) - 1
_PART = 1 << 21
_RUN, _LEFT, _RIGHT, _STEP = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93, 0xCA5A826395121157, 0xA24BAED4963EE407))
_BACK = np.uint64(pow(int(_STEP), -1, 1 << 64))
_PLACE = np.uint64((1 << 26) - 1)
#: ``left`` and ``right`` are hashes of the owner with half a window's other words on that side, if the run has so many.
RUNS = "symbol long, run long, left int, right int, id long, copy int, start int, windows int"
WINDOWS = "symbol long, window long, id long, copy int, start int"
REMOVED = "doc_id long, n_words long, n_removed long, kept_sha256 string"


class Symbols:
    """Neighbouring symbols over the words of some texts.

    ``begin`` and ``end`` are the words that each stands for, ``low`` and
    ``high`` those that decided it.  Texts do not mix: what is decided by a
    text's edge counts as decided by the word beyond it.
    """

    def __init__(self, words: np.ndarray, bounds: np.ndarray):
        self.words, self.name = words, words
        self.begin = self.end = self.low = self.high = np.arange(len(words))
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        self.first, self.last = bounds[:-1][text], bounds[1:][text] - 1

    def _take(self, name, head, tail, low, high) -> None:
        self.name, self.begin, self.end, self.low, self.high = name, self.begin[head], self.end[tail], low, high

    def _joined(self) -> np.ndarray:
        """Whether each symbol and the next are of one text."""
        return self.end[:-1] != self.last[self.end[:-1]]

    def name_runs(self) -> None:
        head = np.flatnonzero(np.append(True, (self.name[1:] != self.name[:-1]) | ~self._joined()))
        times = np.diff(np.append(head, len(self.name)))
        tail = head + times - 1
        before, after = self.begin[head] - 1, self.end[tail] + 1
        # The run ends where the next word differs from the symbol's own; else the next symbol as a whole tells.
        plain_left = (before < self.first[before + 1]) | (self.words[before] != self.words[self.end[head]])
        plain_right = (after > self.last[after - 1]) | (self.words[np.minimum(after, len(self.words) - 1)] != self.words[self.begin[tail]])
        low = np.minimum(self.low[head], np.where(plain_left, before, self.low[np.maximum(head - 1, 0)]))
        high = np.maximum(self.high[tail], np.where(plain_right, after, self.high[np.minimum(tail + 1, len(self.name) - 1)]))
        name = np.where(times > 1, mixed(self.name[head] * _RUN + times.astype(np.uint64)), self.name[head])
        self._take(name, head, tail, low, high)

    def name_pairs(self, turn: int) -> None:
        """Join neighbours of the first and the second half; each turn halves the symbols anew."""
        second = (mixed(self.name + np.uint64(turn)) & np.uint64(1)).astype(bool)
        pair = np.append(~second[:-1] & second[1:] & self._joined(), False)
        head = np.flatnonzero(~np.append(False, pair[:-1]))
        pair, second = pair[head], second[head]
        tail = head + pair
        name = np.where(pair, mixed(self.name[head] * _LEFT + self.name[tail] * _RIGHT), self.name[head])
        # A symbol that stayed alone did so for its neighbour on the side where it could have joined.
        before, after = self.begin[head] - 1, self.end[tail] + 1
        left = np.where(before < self.first[before + 1], before, self.low[np.maximum(head - 1, 0)])
        right = np.where(after > self.last[after - 1], after, self.high[np.minimum(tail + 1, len(self.name) - 1)])
        low = np.where(~pair & second, np.minimum(self.low[head], left), self.low[head])
        high = np.where(~pair & ~second, np.maximum(self.high[tail], right), self.high[tail])
        self._take(name, head, tail, low, high)

    def owners(self, start: np.ndarray) -> np.ndarray:
        """The number of the symbol that owns the window at each of ``start``, or -1 if none lies inside."""
        low = np.searchsorted(self.low, start)
        count = np.searchsorted(self.high, start + WINDOW - 1, side="right") - low
        least = [(mixed(self.name) & ~_PLACE) | np.arange(len(self.name), dtype=np.uint64)]
        while 2 << len(least) <= 2 * WINDOW:
            span = 1 << (len(least) - 1)
            least.append(np.minimum(least[-1], np.append(least[-1][span:], np.full(min(span, len(least[-1])), ~np.uint64(0)))))
        owner = np.full(len(start), -1)
        for power, values in enumerate(least):
            here = np.flatnonzero((count >= 1 << power) & (count < 2 << power))
            at = low[here]
            owner[here] = np.minimum(values[at], values[at + count[here] - (1 << power)]) & _PLACE
        return owner


class Stretches:
    """Hashes of stretches of words."""

    def __init__(self, words: np.ndarray):
        powers = np.full(len(words) + 1, _STEP, np.uint64)
        self.back = np.full(len(words) + 1, _BACK, np.uint64)
        powers[0] = self.back[0] = 1
        self.back = np.cumprod(self.back)
        self.sums = np.append(np.uint64(0), np.cumsum(words * np.cumprod(powers)[:-1]))

    def of(self, start: np.ndarray, count: np.ndarray | int) -> np.ndarray:
        return mixed((self.sums[start + count] - self.sums[start]) * self.back[start])


def owned_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """The runs of windows in some texts: name of the owner, its first and last word, first word of the run and its windows."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    start = np.flatnonzero(np.arange(len(words)) + WINDOW <= bounds[1:][text])
    if not len(start):
        return np.empty(0, np.uint64), start, start, start, start
    symbols = Symbols(words, bounds)
    plain = symbols.owners(start)
    for turn in range(ROUNDS):
        symbols.name_runs()
        symbols.name_pairs(turn)
    owner = symbols.owners(start)
    name, begin, end = (np.where(owner >= 0, a[owner], b) for a, b in (
        (symbols.name, words[plain]), (symbols.begin, plain), (symbols.end, plain)))
    owner = np.where(owner >= 0, owner, -1 - plain)
    head = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (np.diff(start) != 1) | (np.diff(text[start]) != 0)))
    return name[head], begin[head], end[head], start[head], np.diff(np.append(head, len(start)))


def _halves(stretches: Stretches, begin: np.ndarray, end: np.ndarray, start: np.ndarray, windows: np.ndarray) -> list[pa.Array]:
    """Hashes of each run's owner with half of a window's other words before it, and after it; NULL where the run has fewer.

    Each window of the run holds one of the two.
    """
    half = (WINDOW - (end - begin)) // 2
    found = []
    for first, last in ((begin - half, end), (begin, end + half)):
        whole = (first >= start) & (last < start + windows + WINDOW - 1)
        hashes = stretches.of(np.where(whole, first, begin), np.where(whole, last - first, end - begin) + 1)
        found.append(pa.array((hashes >> np.uint64(32)).astype(np.uint32).view(np.int32), mask=~whole))
    return found


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Slices whose texts have about ``_PART`` bytes."""
    for batch in batches:
        bounds, at = text_bytes(batch.column("text"))[1], 0
        while at < len(batch):
            to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _PART)))
            yield batch.slice(at, to - at)
            at = to


def _table(columns: list[np.ndarray | pa.Array], kind: str) -> pa.RecordBatch:
    kinds = {"long": np.int64, "int": np.int32}
    names, types = zip(*(c.split() for c in kind.split(", ")))
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c.astype(kinds[t])) for c, t in zip(columns, types)],
                                      names=list(names))


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of all texts."""
    for part in _parts(batches):
        words, bounds = word_hashes(part.column("text"))
        name, begin, end, start, windows = owned_runs(words, bounds)
        stretches, text = Stretches(words), np.searchsorted(bounds, start, side="right") - 1
        ids, copies = (part.column(c).to_numpy()[text] for c in ("id", "copy"))
        yield _table([name, stretches.of(start, windows + WINDOW - 1), *_halves(stretches, begin, end, start, windows), ids, copies,
                      start - bounds[text], windows], RUNS)


def _list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows of the runs that are listed with each text."""
    for part in _parts(batches):
        words, bounds = word_hashes(part.column("text"))
        runs = part.column("runs")
        text = np.repeat(np.arange(len(part)), np.diff(runs.offsets.to_numpy()))
        name, start, windows = (c.to_numpy() for c in runs.flatten().flatten())
        run = np.repeat(np.arange(len(text)), windows)
        place = start[run] + np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        ids, copies = (part.column(c).to_numpy()[text[run]] for c in ("id", "copy"))
        yield _table([name[run], Stretches(words).of(bounds[text[run]] + place, WINDOW), ids, copies, place], WINDOWS)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What is left of each text without the windows listed with it."""
    for batch in batches:
        rows = []
        for doc_id, text, runs in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "runs"))):
            words, kept, at, removed = text.encode().split(), [], 0, 0
            for run in sorted(runs or (), key=lambda r: r["start"]):
                kept += words[at:run["start"]]
                end = run["start"] + run["windows"] + WINDOW - 1
                removed += max(end - max(at, run["start"]), 0)
                at = max(at, end)
            rows.append((doc_id, len(words), removed, sha256(b" ".join(kept + words[at:])).hexdigest()))
        columns = list(zip(*rows)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:3]], pa.array(columns[3], pa.string())],
                                         names=[c.split()[0] for c in REMOVED.split(", ")])


def _listed(runs: DataFrame, *columns: str) -> DataFrame:
    """One row per document with its runs; they are at most as many as its words."""
    return runs.groupBy("id", "copy").agg(F.collect_list(F.struct(*columns)).alias("runs"))


def earlier_windows(docs: DataFrame, folder: str) -> DataFrame:
    """Runs of windows (``id, copy, start, windows``) whose words a document of a smaller id has too."""
    spark = docs.sparkSession

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def in_several(rows: DataFrame, *keys: str) -> DataFrame:
        """The keys that documents of different ids have, and the least of these ids."""
        return rows.groupBy(*keys).agg(F.min("id").alias("earliest"), F.max("id").alias("last")).filter("last > earliest").drop("last")

    # Keys are stored before they are joined, as Spark splits a frequent key over tasks only where both sides come as they are.
    runs = stored(docs.select("id", "copy", "text").mapInArrow(_enter, RUNS), "runs")
    runs = stored(runs.join(stored(in_several(runs, "symbol").select("symbol"), "symbols"), "symbol"), "shared")
    whole = (runs.join(stored(in_several(runs, "symbol", "run"), "repeated"), ["symbol", "run"]).filter("id > earliest")
             .select("id", "copy", "start", "windows"))

    place = F.struct("id", "copy", "start", "windows")
    firsts = runs.groupBy("symbol", "run").agg(F.min(place).alias("first"), F.array(F.min("left"), F.min("right")).alias("halves"))
    halves = stored(firsts.select("symbol", F.explode("halves").alias("half"), "first.*").filter("half is not null"), "halves")
    agreeing = (halves.join(stored(in_several(halves, "symbol", "half"), "agreeing"), ["symbol", "half"])
                .select("symbol", "id", "copy", "start", "windows"))
    listed = stored(_listed(agreeing.distinct(), "symbol", "start", "windows"), "listed")
    windows = docs.join(listed, ["id", "copy"]).select("id", "copy", "text", "runs").mapInArrow(_list_windows, WINDOWS)
    single = (windows.join(in_several(windows, "symbol", "window"), ["symbol", "window"]).filter("id > earliest")
              .select("id", "copy", "start", F.lit(1).alias("windows")))
    return whole.unionAll(single)


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """One row per document: its words, how many are removed, and a digest of the others.

    A word goes if it lies in a window of 50 words that also starts in a
    document of a smaller id.
    """
    text = whole_text(F.col("text"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                       F.shiftright(F.xxhash64(text), 32).cast("int").alias("copy"), text.alias("text"))
    found = _listed(earlier_windows(docs, work_root(docs.sparkSession, "recompression")), "start", "windows")
    return docs.join(found, ["id", "copy"], "left").select("doc_id", "text", "runs").mapInArrow(_cut, REMOVED)
