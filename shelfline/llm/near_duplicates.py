"""Near-duplicate documents by consistent weighted sampling.

A text is a bag of five-word shingles, weighted by how often each occurs and
by how rare it is: a shingle weighs 1 until it occurs in a tenth of all texts,
and down to half as much beyond.  Improved consistent weighted sampling draws ``SAMPLES``
shingles such that two texts draw the same one with a chance of their
weighted Jaccard similarity.  Samples are banded; a band that two texts share
makes them candidates.  Candidate groups are then verified exactly: texts are
linked if their weighted Jaccard similarity is ``SIMILARITY`` or more, and
linked texts form a class.

Equal texts are collapsed first and cost one text however many there are.  A
bucket never becomes pairs: its members meet the bucket's leader only, the one
of the smallest hash, which alike texts mostly share in all their buckets.  Groups are verified in one task up to
``GROUP_TEXTS`` distinct texts; larger ones are dealt to several tasks by
``DEALS`` of their bands, so that texts that are alike mostly meet again.  A band
that very many texts share is split once more; each piece holds the same
``PIVOTS`` texts, through which the classes of different pieces join.

What this leaves apart in a large group is settled by an exact rule.  If the
shingles of each text are put in one order, rarest first, two texts that are
linked share one among those that open each text and hold a fifth of its
weight.  So texts that share such a shingle are compared, unless all of them are
in one class already.  Where very many share one, they are compared block by
block in tasks of their own, leaving out blocks that one class fills.

A text without words is like equal texts only.  Repeated rows and ids keep
their rows; a class is named by its smallest ``doc_id``, NULL if all are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from shelfline.llm.columns import whole_text
from shelfline.llm.components import components
from shelfline.llm.shingles import mixed, shingle_hashes
from shelfline.session import work_root

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 14, 4
SAMPLES = BANDS * ROWS
#: Share of equal samples that joins a text to its bucket's leader for verification.
CANDIDATE = 0.5
GROUP_TEXTS, DEALS, PIVOTS = 4000, 8, 400
#: Share of texts beyond which a shingle weighs less.
COMMON = 0.1
#: A shingle is looked at if a block has it in more than one of so many texts, which is half of ``COMMON``.
_PER_TEXT = round(2 / COMMON)
#: The least weight: copies stay alike in a corpus that largely consists of them.
LEAST_WEIGHT = 0.5
_HASH_BITS, _BATCH = 50, 1 << 10
_LEVELS = 1 << 16
#: Counters for how common shingles are in large groups; shingles may share one, which costs time only.
_COUNTERS = 1 << 20


def _bags(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of each text: text number, hash and count, by text and hash."""
    hashes, text = shingle_hashes(texts, SHINGLE)
    keys, counts = np.unique((text.astype(np.uint64) << np.uint64(_HASH_BITS)) | (hashes >> np.uint64(64 - _HASH_BITS)), return_counts=True)
    return (keys >> np.uint64(_HASH_BITS)).astype(np.int64), keys & np.uint64((1 << _HASH_BITS) - 1), counts


def _often_somewhere(texts: DataFrame) -> DataFrame:
    """Every shingle (``hash``) that may be common, among few others, and the number of texts as the ``excess`` of -1.

    Each block of texts reports the shingles that are in over half of ``COMMON`` of its texts, and by how much.  What
    blocks leave out is below that share, so a common shingle's excess adds up to over half of ``COMMON`` of all texts,
    however the texts are dealt to blocks.  No more than 20 times a text's shingles on average can reach that.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, seen, excess = 0, np.empty(0, np.uint64), np.empty(0, np.float64)
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                part = batch.column(0).slice(at, _BATCH)
                rows += len(part)
                hashes, n = np.unique(_bags(part)[1], return_counts=True)
                over = n * _PER_TEXT - len(part)
                seen, where = np.unique(np.concatenate((seen, hashes[over > 0])), return_inverse=True)
                excess = np.bincount(where, np.concatenate((excess, over[over > 0])), len(seen))
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen.astype(np.int64), -1)), pa.array(np.append(excess, rows).astype(np.int64))], ["hash", "excess"])
    return texts.mapInArrow(count, "hash long, excess long").groupBy("hash").agg(F.sum("excess").alias("excess"))


def _texts_with(texts: DataFrame, chosen: np.ndarray) -> DataFrame:
    """In how many texts (``n``) each of the ``chosen`` shingles occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(len(chosen), np.int64)
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                hashes = _bags(batch.column(0).slice(at, _BATCH))[1]
                where = np.minimum(np.searchsorted(chosen, hashes), len(chosen) - 1)
                times += np.bincount(where[chosen[where] == hashes], minlength=len(chosen))
        yield pa.RecordBatch.from_arrays([pa.array(chosen.astype(np.int64)), pa.array(times)], ["hash", "n"])
    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


def common_shingles(docs: DataFrame) -> dict[int, float]:
    """The weights of shingles that occur in over a tenth of all texts, whatever the table's partitions.

    There are at most ten times as many as a text has shingles on average.
    """
    texts = docs.select(whole_text(F.col("text")).alias("text"))
    sums = _often_somewhere(texts).persist()
    found = sums.filter("hash = -1").first()
    total = found["excess"] if found else 0
    chosen = sorted(r["hash"] for r in sums.filter((F.col("hash") >= 0) & (F.col("excess") > total)).select("hash").collect())
    sums.unpersist()
    if not chosen:
        return {}
    rows = _texts_with(texts, np.array(chosen, np.uint64)).filter(F.col("n") > COMMON * total).collect()
    return {r["hash"]: max(LEAST_WEIGHT, math.log(total / r["n"]) / math.log(1 / COMMON)) for r in rows}


class WeightedSampler:
    """Improved consistent weighted sampling with tabled random variables."""

    def __init__(self, common: dict[int, float]):
        random = np.random.default_rng(11)
        self.common = np.array(sorted(common), np.uint64)
        self.weight = np.array([common[int(h)] for h in self.common])
        self.r = random.gamma(2, 1, _LEVELS)
        self.log_c = np.log(random.gamma(2, 1, _LEVELS))
        self.beta = random.random(_LEVELS)
        self.turns = random.integers(1 << 62, size=SAMPLES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.plain = self._code(self.log_c - self.r * (1 - self.beta))

    @staticmethod
    def _code(log_a: np.ndarray) -> np.ndarray:
        """Values in the order of ``log_a`` that leave the lower 40 bits free."""
        return (np.clip((log_a + 60) / 80, 0, 1) * ((1 << 24) - 1)).astype(np.uint64) << np.uint64(40)

    def weights(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = counts.astype(np.float64)
        if len(self.common):
            at = np.minimum(np.searchsorted(self.common, hashes), len(self.common) - 1)
            weights *= np.where(self.common[at] == hashes, self.weight[at], 1.0)
        return weights

    def samples(self, texts: pa.Array) -> np.ndarray:
        """A row of sampled shingles' hashes for each text; zeros for one without words."""
        text, hashes, counts = _bags(texts)
        out = np.zeros((len(texts), SAMPLES), np.uint64)
        if not len(hashes):
            return out
        weights = self.weights(hashes, counts)
        odd = np.flatnonzero(weights != 1)
        log_w = np.log(weights[odd])
        starts = np.flatnonzero(np.diff(text, prepend=-1))
        low = hashes & np.uint64((1 << 40) - 1)
        for d, turn in enumerate(self.turns):
            level = ((hashes * turn) >> np.uint64(48)).astype(np.int64)
            values = self.plain[level]
            if len(odd):
                r, log_c, beta = (x[level[odd]] for x in (self.r, self.log_c, self.beta))
                values[odd] = self._code(log_c - r * (np.floor(log_w / r + beta) - beta + 1))
            out[text[starts], d] = np.minimum.reduceat(values | low, starts) & np.uint64((1 << 40) - 1)
        return out


def signatures(docs: DataFrame, common: dict[int, float]) -> DataFrame:
    """``doc_id``, ``node`` (a hash of the text), ``samples`` (a byte of each) and ``bands`` of every row."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(common)
        places = mixed(np.arange(1, SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
        for whole in batches:
            for at in range(0, len(whole), _BATCH):
                batch = whole.slice(at, _BATCH)
                drawn = sampler.samples(batch.column(2))
                bands = mixed((drawn * places).reshape(len(drawn), BANDS, ROWS).sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
                sizes = np.where(drawn.any(1), BANDS, 0)
                offsets = np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)
                kept = bands[sizes > 0].reshape(-1).astype(np.int64)
                small = drawn.astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), batch.column(1), pa.array([x.tobytes() for x in small], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(offsets), pa.array(kept))], ["doc_id", "node", "samples", "bands"])
    slim = docs.select(F.col("doc_id").cast("long"), F.xxhash64(whole_text(F.col("text"))).alias("node"), "text")
    return slim.mapInArrow(sign, "doc_id long, node long, samples binary, bands array<long>")


def _equal_samples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, SAMPLES) for c in (2, 3))
        near = pa.array((a == b).mean(1) >= CANDIDATE)
        yield pa.RecordBatch.from_arrays([batch.column(0).filter(near), batch.column(1).filter(near)], ["a", "b"])


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Each text with the leaders of its buckets whose samples are alike (``a``, ``b``)."""
    placed = nodes.select("node", "samples", F.explode("bands").alias("band"))
    leaders = (placed.groupBy("band").agg(F.min("node").alias("leader"), F.count("*").alias("n"))
               .filter("n > 1").select("band", "leader"))
    pairs = placed.select("node", "band").join(leaders, "band").filter("node != leader").select("node", "leader").distinct()
    own = nodes.select("node", "samples")
    both = (pairs.join(own, "node").join(own.select(F.col("node").alias("leader"), F.col("samples").alias("other")), "leader")
            .select("node", "leader", "samples", "other"))
    return both.mapInArrow(_equal_samples, "a long, b long")


def _linked(texts: pa.Array, sampler: WeightedSampler) -> np.ndarray:
    """For each text the number of the first text of its class, within one group."""
    n = len(texts)
    parts = [_bags(texts.slice(at, _BATCH)) for at in range(0, n, _BATCH)]
    text = np.concatenate([p[0] + i * _BATCH for i, p in enumerate(parts)])
    hashes, counts = (np.concatenate([p[i] for p in parts]) for i in (1, 2))
    single = sampler.weights(hashes, np.ones_like(counts))
    total = np.bincount(text, single * counts, n)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)  # a shingle's second occurrence is a feature of its own
    feature, weight, owner = np.repeat(hashes, counts) + (nth.astype(np.uint64) << np.uint64(_HASH_BITS)), np.repeat(single, counts), np.repeat(text, counts)
    _, feature, times = np.unique(feature, return_inverse=True, return_counts=True)
    shared = times[feature] > 1
    rank = np.cumsum(times > 1) - 1
    feature, weight, owner = rank[feature[shared]], weight[shared], owner[shared]
    order = np.argsort(feature, kind="stable")
    feature, weight, owner = feature[order], np.sqrt(weight[order]), owner[order]
    common = np.zeros((n, n), np.float32)
    width = min(max(256, (1 << 21) // max(n, 1)), int(feature[-1]) + 1 if len(feature) else 1)
    for low in range(0, int(feature[-1]) + 1 if len(feature) else 0, width):
        part = slice(*np.searchsorted(feature, (low, low + width)))
        block = np.zeros((n, width), np.float32)
        block[owner[part], feature[part] - low] = weight[part]
        common += block @ block.T
    total = total.astype(np.float32)
    near = np.eye(n, dtype=bool)
    for low in range(0, n, 256):
        part = slice(low, low + 256)
        near[part] |= common[part] >= np.float32(SIMILARITY - 1e-5) * (total[part, None] + total[None, :] - common[part])
    label, todo = np.full(n, -1), np.ones(n, bool)
    for i in range(n):
        if not todo[i]:
            continue
        front = np.array([i])
        while len(front):
            label[front], todo[front] = i, False
            front = np.flatnonzero(near[front].any(0) & todo)
    return label


def verify(grouped: DataFrame, common: dict[int, float]) -> DataFrame:
    """Each ``node`` with the ``root`` of its class, from rows ``part, node, text`` of groups that lie together and in order."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler, held = WeightedSampler(common), []

        def done() -> pa.RecordBatch:
            group = pa.Table.from_batches(held).combine_chunks()
            nodes = group.column("node").to_numpy()
            return pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(nodes[_linked(group.column("text").combine_chunks(), sampler)])], ["node", "root"])
        for batch in batches:
            parts = batch.column(0).to_numpy()
            cuts = np.flatnonzero(np.diff(parts)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(parts)]):
                if held and len(parts) and held[-1].column(0)[0].as_py() != parts[start]:
                    yield done()
                    held = []
                if end > start:
                    held.append(batch.slice(start, end - start))
        if held:
            yield done()
    return grouped.mapInArrow(check, "node long, root long")


def split_parts(dealt: DataFrame) -> DataFrame:
    """The same ``node, part`` rows, with parts of more than ``GROUP_TEXTS`` texts in pieces that share their first texts."""
    sizes = dealt.groupBy("part").agg(F.count("*").alias("n")).filter(F.col("n") > GROUP_TEXTS)
    sized = dealt.join(sizes, "part", "left")
    pieces = F.ceil(F.col("n") / (GROUP_TEXTS - PIVOTS))
    own = sized.select("node", F.when(F.col("n").isNull(), F.col("part")).otherwise(
        F.xxhash64("part", F.pmod(F.xxhash64("node", "part"), pieces))).alias("part"))
    order = Window.partitionBy("part").orderBy("node")
    pivots = (sized.filter("n is not null").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= PIVOTS)
              .withColumn("piece", F.explode(F.sequence(F.lit(0).cast("long"), pieces - 1))))
    return own.unionAll(pivots.select("node", F.xxhash64("part", "piece").alias("part"))).distinct()


def shingle_counts(texts: DataFrame) -> np.ndarray:
    """In how many of some texts the shingles of each counter occur."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times = np.zeros(_COUNTERS, np.int64)
        for batch in batches:
            for at in range(0, len(batch), _BATCH):
                times += np.bincount((_bags(batch.column(0).slice(at, _BATCH))[1] % np.uint64(_COUNTERS)).astype(np.int64), minlength=_COUNTERS)
        used = np.flatnonzero(times)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(times[used])], ["counter", "n"])
    sums = texts.select("text").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(_COUNTERS, np.int64)
    out[sums.column("counter").to_numpy()] = sums.column("n").to_numpy()
    return out


def opening_shingles(texts: DataFrame, common: dict[int, float]) -> DataFrame:
    """The rarest shingles (``key``) of each ``node``, of which any two texts that are linked share one."""
    times = shingle_counts(texts)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(common)
        for whole in batches:
            for at in range(0, len(whole), _BATCH):
                batch = whole.slice(at, _BATCH)
                text, hashes, counts = _bags(batch.column(1))
                often = times[(hashes % np.uint64(_COUNTERS)).astype(np.int64)]
                order = np.lexsort((hashes, often, text))
                text, hashes, often, weights = text[order], hashes[order], often[order], sampler.weights(hashes, counts)[order]
                total = np.bincount(text, weights, len(batch))
                before = np.cumsum(weights) - weights - (np.cumsum(total) - total)[text]
                # Texts that share none of these have less than SIMILARITY of the weight of one in common.
                opens = (before <= (1 - SIMILARITY + 1e-3) * total[text]) & (often > 1)
                yield pa.RecordBatch.from_arrays([pa.array(hashes[opens].astype(np.int64)), batch.column(0).take(pa.array(text[opens]))], ["key", "node"])
    return texts.select("node", "text").mapInArrow(choose, "key long, node long")


def parts_left(opening: DataFrame, known: DataFrame, stored) -> DataFrame:
    """``node, part`` rows in which any two texts meet that share an opening shingle and are in different classes of ``known``."""
    placed = stored(opening.join(known, "node", "left").select("key", "node", F.coalesce("label", "node").alias("class")), "opening")
    held = placed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("texts"),
                                     F.min("class").alias("least"), F.max("class").alias("most")).filter("least != most")
    # Shingles that the same texts share make one part.
    chosen = stored(held.groupBy("texts", "n").agg(F.min("key").alias("key")).select("key", "n"), "shared")
    members = placed.join(chosen, "key").withColumnRenamed("key", "part")
    few = members.filter(F.col("n") <= GROUP_TEXTS).select("node", "part")
    many = members.filter(F.col("n") > GROUP_TEXTS)
    size = GROUP_TEXTS // 2
    large = many.groupBy("part", "class").agg(F.count("*").alias("held")).filter(F.col("held") > size)
    own = F.xxhash64("class", F.pmod(F.xxhash64("node"), F.ceil(F.col("held") / size)))
    mixed_block = F.xxhash64(F.pmod(F.xxhash64("class"), F.ceil(2 * F.col("n") / size)))
    blocks = stored(many.join(large, ["part", "class"], "left").select(
        "part", "node", F.when(F.col("held").isNull(), mixed_block).otherwise(own).alias("block"),
        F.when(F.col("held").isNotNull(), F.col("class")).alias("only")), "blocks")
    names = blocks.select("part", "block", "only").distinct()
    others = names.select("part", F.col("block").alias("other"), F.col("only").alias("other_only"))
    pairs = names.join(others, "part").filter("block <= other and (only is null or other_only is null or only != other_only)")
    pairs = pairs.select("part", F.xxhash64("part", "block", "other").alias("pair"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return few.unionAll(blocks.join(pairs, ["part", "block"]).select("node", F.col("pair").alias("part")))


def classes(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``node`` and ``class_id`` of every row: the smallest id among documents that are linked."""
    spark, folder = docs.sparkSession, work_root(docs.sparkSession, "near-duplicates")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")
    common = common_shingles(docs)
    signed = stored(signatures(docs, common), "signatures")
    firsts = signed.groupBy("node").agg(F.min("doc_id").alias("first"))
    nodes = signed.dropDuplicates(["node"]).select("node", "samples", "bands")
    groups = components(stored(candidate_edges(nodes), "edges"), f"{folder}/groups")
    sizes = groups.groupBy("label").agg(F.count("*").alias("n"))
    bands = signed.dropDuplicates(["node"]).select("node", F.slice("bands", 1, DEALS).alias("bands"))
    # A small group is one part; a large one is parted anew by each of several bands.
    dealt = groups.join(sizes, "label").join(bands, "node").select("node", F.explode(
        F.when(F.col("n") <= GROUP_TEXTS, F.array(F.xxhash64("label"))).otherwise(F.transform(
            "bands", lambda b, i: F.xxhash64("label", i, F.pmod(b, F.ceil(2 * F.col("n") / GROUP_TEXTS)))))).alias("part"))
    dealt = stored(split_parts(stored(dealt, "dealt")), "parts")
    texts = docs.select(F.xxhash64(whole_text(F.col("text"))).alias("node"), F.col("doc_id").cast("long").alias("doc_id"), whole_text(F.col("text")).alias("text"))

    def with_text(rows: DataFrame) -> DataFrame:
        chosen = rows.join(firsts, "node")
        return texts.join(chosen, (texts["node"] == chosen["node"]) & texts["doc_id"].eqNullSafe(chosen["first"])).select(
            *[chosen[c] for c in rows.columns], "text")

    def links(parts: DataFrame, name: str) -> DataFrame:
        grouped = with_text(parts).select("part", "node", "text").repartition("part").sortWithinPartitions("part", "node")
        return stored(verify(grouped, common), name).filter("node != root").select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = links(dealt, "links")
    linked = components(found, f"{folder}/classes")
    large = groups.join(sizes.filter(F.col("n") > GROUP_TEXTS), "label").select("node")
    if not large.isEmpty():
        left = parts_left(opening_shingles(with_text(large), common), linked, stored)
        linked = components(found.unionAll(links(left, "links-left")), f"{folder}/all-classes")
    named = linked.join(firsts, "node")
    named = named.join(named.groupBy("label").agg(F.min("first").alias("class_id")), "label").select("node", "class_id")
    return signed.select("doc_id", "node").join(firsts, "node").join(named, "node", "left").select(
        "doc_id", "node", F.coalesce("class_id", "first").alias("class_id"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``class_id`` of every document."""
    return classes(docs).select("doc_id", "class_id")


def one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the smallest id of each class, with its own columns."""
    spark, folder = docs.sparkSession, work_root(docs.sparkSession, "representatives")
    classes(docs).filter(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("node", "doc_id").agg(
        F.count("*").alias("n")).write.parquet(folder)
    kept = spark.read.parquet(folder)
    rows = docs.join(kept, (F.xxhash64(whole_text(docs["text"])) == kept["node"]) & docs["doc_id"].eqNullSafe(kept["doc_id"]))
    single = rows.select(*[docs[c] for c in docs.columns])
    return single.dropDuplicates(["doc_id", "text"]) if not kept.filter("n > 1").isEmpty() else single
