"""Passages of 200 bytes or more that occur again anywhere in a corpus.

The index is a family of sparse suffix arrays.  Of each text only the
suffixes that begin at chosen places are kept: a window of ``LENGTH`` bytes
is owned by the ``GRAM`` bytes in it with the least hash, so equal windows are
owned by equal grams wherever they stand.  Neighbouring windows of one owner
form a run, one entry of about a hundredth of the text's length.  An array's
entries are ordered by a hash of the suffix's first ``GRAM`` bytes rather than
by the bytes, as only equality of long beginnings matters.  A new batch gets
an array of its own; arrays of equal rank merge into one of the next rank, so
``n`` batches leave about ``log n`` arrays, each sorted, to be scanned together.

A scan finds runs that occur again as a whole, and runs that share their gram
with other runs.  The latter are fetched from the texts and compared window by
window, which settles exactly where a shared passage begins and ends.  Windows
are hashed where their text is read and counted by hash, so that a passage that
runs on differently in very many documents fills no task.

Matches are of UTF-8 bytes and never cross documents.  NULL texts are empty,
texts below ``LENGTH`` bytes keep everything, and repeated rows count as
occurrences of each other.
"""

from __future__ import annotations

import contextlib
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from shelfline.llm.shingles import mixed, text_bytes
from shelfline.session import work_root

LENGTH, GRAM = 200, 40
#: Grams in a window.
INSIDE = LENGTH - GRAM + 1
_CODES = np.random.default_rng(3).integers(1 << 63, size=256, dtype=np.uint64)
_STEP = 0xD6E8FEB86659FD93
_BACK = pow(_STEP, -1, 1 << 64)
#: Bytes of text that are hashed together, but for longer documents.
_PART = 1 << 21
_FILES = 1 << 20
#: Bytes of runs whose windows are hashed together: each window takes several times its bytes.
_RUN_PART = 1 << 18
ENTRIES = "gram long, run long, file int, start long, windows int, periodic boolean"
REMOVED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Hashes:
    """Hashes of any stretch of some bytes."""

    def __init__(self, data: np.ndarray):
        powers = np.full(len(data) + 1, _STEP, np.uint64)
        back = np.full(len(data) + 1, _BACK, np.uint64)
        powers[0] = back[0] = 1
        self.back = np.cumprod(back)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * np.cumprod(powers)[:-1], out=self.sums[1:])

    def each(self, length: int) -> np.ndarray:
        """Of every stretch of ``length`` bytes."""
        return mixed((self.sums[length:] - self.sums[:-length]) * self.back[:-length]) if len(self.sums) > length else np.empty(0, np.uint64)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    rest = width - span
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def runs(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Gram, hash, start, number of windows, and whether its gram recurs inside, of each run in some documents."""
    none = (np.empty(0, np.uint64), np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool))
    if len(data) < LENGTH:
        return none
    hashes = Hashes(data)
    grams = hashes.each(GRAM)
    owner = _least(grams, INSIDE)
    last = np.zeros(len(owner) + 1, np.int32)  # +1 where a document's windows begin, -1 after them
    whole = np.diff(bounds) >= LENGTH
    np.add.at(last, bounds[:-1][whole], 1)
    np.add.at(last, bounds[1:][whole] - LENGTH + 1, -1)
    inside = np.cumsum(last[:-1]) > 0
    begins = inside.copy()
    begins[1:] &= (owner[1:] != owner[:-1]) | ~inside[:-1] | (last[1:-1] > 0)
    start = np.flatnonzero(begins)
    if not len(start):
        return none
    stops = np.append(np.flatnonzero(inside[:-1] & ~inside[1:]) + 1, len(inside))
    end = np.minimum(np.append(start[1:], len(inside)), stops[np.searchsorted(stops, start, side="right")])
    periodic = np.zeros(len(start), bool)
    view = np.lib.stride_tricks.sliding_window_view(grams, INSIDE)
    for at in range(0, len(start), 4096):
        part = slice(at, at + 4096)
        value = owner[start[part]][:, None]
        first = start[part] + (view[start[part]] == value).argmax(1)
        final = end[part] - 1 + INSIDE - 1 - (view[end[part] - 1] == value)[:, ::-1].argmax(1)
        periodic[part] = first != final
    return owner[start], hashes.of(start, end + LENGTH - 1), start, end - start, periodic


def _parts(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of about ``_PART`` bytes."""
    bounds = text_bytes(texts)[1]
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + _PART)))
        yield texts.slice(at, to - at)
        at = to


def _text_file(folder: str, number: int) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, f"{path}/{number}.parquet"


class PassageIndex:
    """Suffix arrays over batches of documents, in one shared folder."""

    def __init__(self, spark, folder: str):
        self.spark, self.folder, self.batches = spark, folder, 0
        #: Rank and folder of each array.
        self.arrays: list[tuple[int, str]] = []

    def add(self, docs: DataFrame) -> None:
        """Store a batch's texts and its array, then merge arrays of equal rank."""
        texts, first = f"{self.folder}/texts", self.batches * _FILES

        def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number = first + TaskContext.get().partitionId()
            system, path = _text_file(texts, number)
            system.create_dir(path.rpartition("/")[0], recursive=True)
            attempt, base = f"{path}.{uuid.uuid4().hex}", 0
            kinds = pa.schema([("doc_id", pa.int64()), ("text", pa.string())])
            with pq.ParquetWriter(attempt, kinds, filesystem=system, compression="zstd") as out:
                for batch in batches:
                    out.write_table(pa.Table.from_batches([batch]).cast(kinds), row_group_size=2000)
                    for part in _parts(batch.column(1)):
                        data, bounds = text_bytes(part)
                        gram, run, start, windows, periodic = runs(data, bounds)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(gram.astype(np.int64)), pa.array(run.astype(np.int64)), pa.array(np.full(len(gram), number, np.int32)),
                             pa.array(start + base), pa.array(windows.astype(np.int32)), pa.array(periodic)], [x.split()[0] for x in ENTRIES.split(", ")])
                        base += len(data)
            with contextlib.suppress(FileExistsError):  # another attempt at this task wrote the same
                system.move(attempt, path)
        slim = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
        self._store(slim.mapInArrow(enter, ENTRIES), 0)
        self.batches += 1
        while len(self.arrays) > 1 and self.arrays[-1][0] == self.arrays[-2][0]:
            rank, merged = self.arrays[-1][0] + 1, self._read(self.arrays[-2:])
            del self.arrays[-2:]
            self._store(merged, rank)

    def _store(self, entries: DataFrame, rank: int) -> None:
        path = f"{self.folder}/arrays/{uuid.uuid4().hex}"
        entries.repartition("gram").sortWithinPartitions("gram", "run").write.parquet(path)
        self.arrays.append((rank, path))

    def _read(self, arrays: list[tuple[int, str]]) -> DataFrame:
        return self.spark.read.schema(ENTRIES).parquet(*[path for _, path in arrays])

    def repeats(self) -> DataFrame:
        """Stretches of windows (``file``, ``start``, ``windows``) that occur elsewhere in what was added."""
        same_gram = Window.partitionBy("gram")
        same_run = Window.partitionBy("gram", "run")
        scanned = (self._read(self.arrays).withColumn("times", F.count("*").over(same_run))
                   .withColumn("mixed", (F.min("run").over(same_gram) != F.max("run").over(same_gram)) | F.col("periodic"))
                   .filter("times > 1 or mixed"))
        found = f"{self.folder}/found-{uuid.uuid4().hex}"
        scanned.write.parquet(found)
        scanned = self.spark.read.parquet(found)
        whole = scanned.filter("times > 1").select("file", "start", "windows")
        one = F.min(F.struct("file", "start", "windows")).alias("at")
        compared = scanned.filter("mixed").groupBy("gram", "run").agg(one, F.max("times").alias("times")).select("gram", "times", "at.*")
        return whole.unionAll(self._compare(compared))

    def _windows(self, places: DataFrame) -> DataFrame:
        """The hash and place of each window of some runs, each task reading the texts of its files once."""
        texts = f"{self.folder}/texts"

        def fetch(number: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            start, windows, times = (rows.column(c).to_numpy() for c in ("start", "windows", "times"))
            for base, _, data, _ in _stored_texts(texts, number):
                here = slice(*np.searchsorted(start, (base, base + len(data))))
                parts = np.cumsum(windows[here].astype(np.int64) + LENGTH - 1) // _RUN_PART
                for part in np.split(np.arange(here.start, here.stop), np.flatnonzero(np.diff(parts)) + 1):
                    if len(part):
                        run, place, found = _window_hashes(data, start[part] - base, windows[part].astype(np.int64))
                        yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(times[part][run]),
                                                          pa.array(np.full(len(run), number, np.int32)), pa.array(place + base)],
                                                         ["window", "times", "file", "start"])
        # A given number of tasks is kept: few rows come in, but very many windows go out.
        tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return _by_file(places.select("times", "file", "start", "windows"), fetch, "window long, times long, file int, start long", tasks)

    def _compare(self, places: DataFrame) -> DataFrame:
        """The stretches of runs with one place whose windows other runs, or other places of the run, have too."""
        shared = f"{self.folder}/shared-{uuid.uuid4().hex}"
        (self._windows(places).groupBy("window").agg(F.sum("times").alias("n")).filter("n > 1").select("window")
         .write.parquet(shared))
        found = self._windows(places.filter("times = 1")).join(self.spark.read.parquet(shared), "window", "left_semi")
        near = found.select("file", "start").repartition("file", F.floor(F.col("start") / _PART)).sortWithinPartitions("file", "start")
        return near.mapInArrow(_stretches, "file int, start long, windows int")

    def cut(self) -> DataFrame:
        """Each document's sizes and a digest of what is left of it without repeated passages."""
        texts = f"{self.folder}/texts"
        system, path = fs.FileSystem.from_uri(texts)
        numbers = [int(x.base_name.split(".")[0]) for x in system.get_file_info(fs.FileSelector(path)) if x.base_name.endswith(".parquet")]
        every = self.spark.createDataFrame([(n, -1, 0) for n in numbers], "file int, start long, windows int")

        def remove(number: int, rows: pa.Table) -> Iterator[pa.RecordBatch]:
            start, windows = rows.column("start").to_numpy(), rows.column("windows").to_numpy()
            start, windows = start[windows > 0], windows[windows > 0]
            for base, doc_ids, data, bounds in _stored_texts(texts, number):
                here = slice(*np.searchsorted(start, (base, base + len(data))))
                edges = np.zeros(len(data) + 1, np.int32)
                np.add.at(edges, start[here] - base, 1)
                np.add.at(edges, start[here] - base + windows[here] + LENGTH - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out = []
                for doc_id, low, high in zip(doc_ids, bounds[:-1], bounds[1:]):
                    mask = gone[low:high]
                    spans = int(np.count_nonzero(mask[1:] & ~mask[:-1]) + (len(mask) > 0 and mask[0]))
                    out.append((doc_id, int(high - low), int(mask.sum()), spans, hashlib.sha256(data[low:high][~mask].tobytes()).hexdigest()))
                columns = list(zip(*out)) or [[]] * 5
                yield pa.RecordBatch.from_arrays([*[pa.array(c, pa.int64()) for c in columns[:4]], pa.array(columns[4], pa.string())],
                                                 [x.split()[0] for x in REMOVED.split(", ")])
        return _by_file(self.repeats().unionAll(every), remove, REMOVED)


def _window_hashes(data: np.ndarray, start: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each window of some runs: the run's number, the window's place in ``data`` and its hash."""
    sizes = windows + LENGTH - 1
    hashes = Hashes(np.concatenate([data[s:s + n] for s, n in zip(start, sizes)])).each(LENGTH)
    run = np.repeat(np.arange(len(windows)), windows)
    offset = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
    return run, start[run] + offset, hashes[(np.cumsum(sizes) - sizes)[run] + offset]


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring windows (``file``, ``start``, in order) as one stretch."""
    for batch in batches:
        file, start = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        if len(start):
            low = np.concatenate(([0], np.flatnonzero((np.diff(start) != 1) | (np.diff(file) != 0)) + 1))
            yield pa.RecordBatch.from_arrays([pa.array(file[low]), pa.array(start[low]), pa.array(np.diff(np.append(low, len(start))).astype(np.int32))],
                                             ["file", "start", "windows"])


def _stored_texts(folder: str, number: int) -> Iterator[tuple[int, list, np.ndarray, np.ndarray]]:
    """Parts of a stored file: bytes before it, document ids, the bytes, and each document's bounds."""
    system, path = _text_file(folder, number)
    base = 0
    with system.open_input_file(path) as source:
        for batch in pq.ParquetFile(source).iter_batches(batch_size=2000):
            data, bounds = text_bytes(batch.column(1))
            yield base, batch.column(0).to_pylist(), data, bounds
            base += len(data)


def _by_file(rows: DataFrame, work, kind: str, tasks: int | None = None) -> DataFrame:
    """``work(file, its rows by start)`` for each file; a task holds the rows of one file."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            files = batch.column("file").to_numpy()
            cuts = np.flatnonzero(np.diff(files)) + 1
            for low, high in zip([0, *cuts], [*cuts, len(files)]):
                if held and high > low and held[-1].column("file")[0].as_py() != files[low]:
                    yield from work(held[-1].column("file")[0].as_py(), pa.Table.from_batches(held))
                    held = []
                if high > low:
                    held.append(batch.slice(low, high - low))
        if held:
            yield from work(held[-1].column("file")[0].as_py(), pa.Table.from_batches(held))
    dealt = rows.repartition(tasks, "file") if tasks else rows.repartition("file")
    return dealt.sortWithinPartitions("file", "start").mapInArrow(each, kind)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: bytes, bytes and stretches removed, and the SHA-256 of the bytes that remain."""
    index = PassageIndex(docs.sparkSession, work_root(docs.sparkSession, "passages"))
    index.add(docs)
    return index.cut()
