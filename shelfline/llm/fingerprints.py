"""Threshold-scaled document fingerprints.

A fingerprint keeps every hash of a five-word shingle that lies below a
fixed fraction of the hash range, and the smallest hash whatever its value.
Longer texts keep more hashes, so two fingerprints estimate both likeness
and containment however unequal their documents are, and the fingerprint of
a union is made from the union of the two (``merge``).

A text of fewer than five words is one shingle; an empty one has an empty
fingerprint, which is like another empty one (1.0) and unlike all else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from shelfline.llm.columns import bind, whole_text, window_hashes, words

SHINGLE = 5
#: One hash in so many is kept.
ONE_IN = 4
#: Bits of a kept hash.
BITS = 40
#: Documents that share a task while neighbours are matched, and the most such groups.
GROUP_ROWS, SIDE = 1500, 128


def sketch(text: Column) -> Column:
    """The kept hashes of a non-null text, ascending."""
    hashes = F.transform(window_hashes(words(text), SHINGLE), lambda h: F.shiftrightunsigned(h, 64 - BITS))
    return bind(hashes, lambda h: F.array_sort(F.array_distinct(F.when(F.size(h) == 0, h).otherwise(
        F.concat(F.array(F.array_min(h)), F.filter(h, lambda x: x < (1 << BITS) // ONE_IN))))))


def merge(a: Column, b: Column) -> Column:
    """The sketch of two documents taken together."""
    joined = F.array_sort(F.array_union(a, b))
    return bind(joined, lambda h: F.filter(h, lambda x, i: (i == 0) | (x < (1 << BITS) // ONE_IN)))


def as_string(hashes: Column) -> Column:
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h), BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketched documents."""
    both = F.size(F.array_intersect(a, b))
    whole = F.size(a) + F.size(b) - both
    return F.when(whole == 0, 1.0).otherwise(both / whole).cast("double")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller document's shingles that the other one has."""
    least = F.least(F.size(a), F.size(b))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).when(least == 0, 0.0).otherwise(
        F.size(F.array_intersect(a, b)) / least).cast("double")


def _id_groups(docs: DataFrame) -> tuple[list[list[int]], int | None]:
    """Ids that part the id range into groups of about ``GROUP_ROWS`` documents, in up to ``SIDE`` lists; the largest id."""
    rows, largest = docs.agg(F.count("*"), F.max("doc_id")).first()
    groups = min(SIDE * SIDE, rows // GROUP_ROWS + 1)
    if groups < 2 or largest is None:
        return [[]], largest
    shares = [i / groups for i in range(1, groups)]
    cuts = sorted(set(docs.agg(F.percentile_approx("doc_id", shares, 100_000)).first()[0]) - {largest})
    step = max(1, -(-len(cuts) // SIDE))
    return [cuts[i:i + step] for i in range(0, len(cuts), step)] or [[]], largest


def with_next(docs: DataFrame) -> DataFrame:
    """Each row with struct ``next``: the row that follows by descending ``doc_id``; the last one's is the first.

    ``docs`` has ``doc_id``, ``text`` and whatever is to be carried along.
    Rows with equal ids follow each other by text, rows without an id come
    last.  The id range is parted at ids that occur: a group's highest row is
    copied to the group above, whose lowest row it follows, so one shuffle
    places all neighbours.
    """
    cuts, largest = _id_groups(docs)
    tops = F.array(*[F.lit(c[-1] if c else 0) for c in cuts]).cast("array<bigint>")
    nested = F.array(*[F.array(*[F.lit(x) for x in c]).cast("array<bigint>") for c in cuts])
    width = len(cuts[0])
    major = F.size(F.filter(tops, lambda c: c < F.col("doc_id")))
    minor = F.size(F.filter(F.coalesce(F.get(nested, F.col("_major")), F.array().cast("array<bigint>")),
                            lambda c: c < F.col("doc_id")))
    is_cut = F.array_contains(F.coalesce(F.get(nested, F.col("_major")), F.array().cast("array<bigint>")), F.col("doc_id"))
    own = F.struct(F.col("_group").alias("g"), F.lit(0).alias("copy"))
    above = F.struct((F.col("_group") + 1).alias("g"), F.lit(1).alias("copy"))
    around = F.struct(F.lit(0).alias("g"), F.lit(2).alias("copy"))
    placed = (docs.select(F.struct("*").alias("row"), "doc_id")
              .withColumn("_major", F.when(F.col("doc_id").isNull() | F.lit(not width), 0).otherwise(major))
              .withColumn("_group", F.when(F.col("doc_id").isNull() | F.lit(not width), 0).otherwise(
                  F.least(F.col("_major") * width + minor, F.lit(sum(map(len, cuts))))))
              .withColumn("_at", F.explode(F.array_compact(F.array(
                  own, F.when(F.coalesce(is_cut, F.lit(False)), above),
                  F.when(F.col("doc_id").eqNullSafe(F.lit(largest).cast("bigint")), around))))))
    order = Window.partitionBy("_at.g").orderBy(F.col("_at.copy") == 2, F.col("row.doc_id").desc_nulls_last(), "row.text")
    return placed.withColumn("next", F.lead("row").over(order)).filter("_at.copy = 0").select("row", "next")


def edited_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, its ``sketch``, the ``next_sketch``, and ``edited``: the text whose second half is the next one's start."""
    own = docs.select("doc_id", whole_text(F.col("text")).alias("text")).withColumn("sketch", sketch(F.col("text")))
    half = F.floor(F.length("row.text") / 2).cast("int")
    return with_next(own).select(
        "row.doc_id", "row.text", "row.sketch", F.col("next.sketch").alias("next_sketch"),
        F.concat(F.substring("row.text", F.lit(1), F.length("row.text") - half),
                 F.substring("next.text", F.lit(1), half)).alias("edited"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """One row per document: its fingerprint, that of its edited text, and how like they and the next document are."""
    both = edited_texts(docs).withColumn("edited_sketch", sketch(F.col("edited")))
    return both.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        as_string(F.col("sketch")).alias("fingerprint"), as_string(F.col("edited_sketch")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("contained_edited"),
        containment(F.col("sketch"), F.col("next_sketch")).alias("contained_next"))
