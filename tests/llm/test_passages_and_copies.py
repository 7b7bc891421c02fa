"""Repeated passages, near duplicates and fingerprints against brute force, on texts made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from shelfline.llm import fingerprints, near_duplicates, quality_rules, repeated_passages
from shelfline.session import work_root

DOCS = "doc_id long, text string, lang string, source string, n_chars long, node string, m int"


def made_up(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgéß", k=draw.randint(2, 9))) for _ in range(words))


def frame(spark, texts):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "x", 1) for i, t in texts], DOCS)


def corpus():
    base, passage = made_up(1, 150), made_up(2, 60)
    edited = base.split()
    edited[70] = "changed"
    return [(1, base), (2, base), (3, " ".join(edited)), (4, made_up(3, 90) + " " + passage), (5, passage + " " + made_up(4, 90)),
            (6, made_up(5, 90)), (7, None), (8, ""), (9, "one two"), (10, "one two"), (11, "a" * 450), (12, "ab" * 140), (6, made_up(5, 90)),
            (None, "x" * 199), (13, "é" * 150)]


def without_repeats(texts, length=200):
    data = [(t or "").encode() for _, t in texts]
    seen = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    rows = []
    for (doc_id, _), b in zip(texts, data):
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if seen[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        spans = sum(1 for i, x in enumerate(gone) if x and (not i or not gone[i - 1]))
        rows.append((doc_id, len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, y in zip(b, gone) if not y)).hexdigest()))
    return sorted(rows, key=str)


def test_repeated_passages_match_brute_force(spark):
    rows = [tuple(r) for r in repeated_passages.remove_repeats(frame(spark, corpus())).collect()]
    assert sorted(rows, key=str) == without_repeats(corpus())


def test_batches_merge_and_find_the_same_passages(spark):
    texts = corpus()
    index = repeated_passages.PassageIndex(spark, work_root(spark, "batches"))
    for at in range(0, len(texts), 5):
        index.add(frame(spark, texts[at:at + 5]))
    assert [rank for rank, _ in index.arrays] == [1, 0]
    assert sorted([tuple(r) for r in index.cut().collect()], key=str) == without_repeats(texts)


def test_a_passage_that_runs_on_differently_everywhere(spark):
    """A notice in every text: what goes between tasks are windows, so no row or task holds all texts around it."""
    notice = made_up(50, 60)
    texts = [(i, f"{made_up(2000 + i, 30)} {notice} {made_up(3000 + i, 30)}") for i in range(60)]
    index = repeated_passages.PassageIndex(spark, work_root(spark, "notice"))
    index.add(frame(spark, texts))
    assert sorted([tuple(r) for r in index.cut().collect()], key=str) == without_repeats(texts)
    plan = index.repeats()._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"hashpartitioning\(gram#\d+L?, \d+\)", plan)


def test_near_duplicates_share_a_class(spark):
    rows = near_duplicates.near_duplicate_classes(frame(spark, corpus())).collect()
    classes = {r["doc_id"]: r["class_id"] for r in rows}
    assert len(rows) == len(corpus())
    assert classes[1] == classes[2] == classes[3] == 1
    assert classes[7] == classes[8] == 7 and classes[9] == classes[10] == 9
    assert all(classes[i] == i for i in (4, 5, 6, 11, 12, 13)) and classes[None] is None


def near_by_brute_force(texts):
    """Classes by the weighted Jaccard similarity of all pairs, from shingles as tuples of words."""
    bags = {i: Counter(tuple(t.split()[k:k + 5]) for k in range(max(1, len(t.split()) - 4))) for i, t in texts}
    held = Counter(s for bag in bags.values() for s in bag)
    weight = {s: max(0.5, math.log10(len(texts) / n)) if n > len(texts) / 10 else 1.0 for s, n in held.items()}
    label = {i: i for i in bags}
    for a in bags:
        for b in bags:
            least, most = (sum(weight[s] * n for s, n in x.items()) for x in (bags[a] & bags[b], bags[a] | bags[b]))
            if a < b and least >= 0.8 * most:
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_duplicates_match_brute_force_however_the_table_is_dealt(spark):
    """Half of all texts open alike, and every other text has an edited copy."""
    choice, texts = random.Random(5), []
    notice = made_up(77, 40)
    for i in range(30):
        own = made_up(2000 + i, 120)
        text = f"{notice} {own}" if i % 2 else own
        edited = text.split()
        for _ in range(choice.choice((0, 1, 2, 9))):
            edited[choice.randrange(45, len(edited))] = "other"
        texts += [(i, text), (100 + i, " ".join(edited))]
    expected = near_by_brute_force(texts)
    assert 30 < len(set(expected.values())) < 60
    for parts in (1, 7, 60):
        rows = near_duplicates.near_duplicate_classes(frame(spark, texts).repartition(parts)).collect()
        assert {r["doc_id"]: r["class_id"] for r in rows} == expected, parts


def test_a_large_group_is_verified_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 40)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 8)
    base = made_up(30, 150).split()
    copies = [(i, " ".join([*base[:i % 150], f"new{i}", *base[i % 150 + 1:]])) for i in range(200)]
    others = [(i, made_up(i, 80)) for i in range(500, 520)]
    rows = near_duplicates.near_duplicate_classes(frame(spark, copies + others)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: 0 if i < 200 else i for i, _ in copies + others}
    dealt = spark.range(1000).select(F.xxhash64("id").alias("node"), F.when(F.col("id") < 30, 1).otherwise(2).cast("long").alias("part"))
    pieces = near_duplicates.split_parts(dealt)
    assert pieces.select("node").distinct().count() == 1000
    assert pieces.groupBy("part").count().agg(F.max("count")).first()[0] < 80


def test_a_large_family_on_one_template_loses_no_link(spark, monkeypatch):
    """Pages share most of their text; every third one has a copy that is just alike enough."""
    monkeypatch.setattr(near_duplicates, "GROUP_TEXTS", 40)
    monkeypatch.setattr(near_duplicates, "PIVOTS", 4)
    template, texts = made_up(40, 450), []
    for i in range(150):
        own = made_up(1000 + i, 100).split()
        texts.append((i, " ".join([template, *own])))
        if i % 3 == 0:
            texts.append((1000 + i, " ".join([template, *own[:70], *made_up(5000 + i, 30).split()])))
    rows = near_duplicates.near_duplicate_classes(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["class_id"] for r in rows} == {i: i % 1000 for i, _ in texts}


def test_one_document_of_each_class_stays(spark):
    docs = frame(spark, corpus())
    kept = near_duplicates.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 4, 5, 6, 7, 9, 11, 12, 13]
    clashing = docs.withColumns({name: F.lit(1) for name in ("_node", "_first", "node", "n")})
    assert near_duplicates.one_of_each(clashing).columns == clashing.columns


def test_no_documents(spark):
    none = frame(spark, [])
    assert near_duplicates.near_duplicate_classes(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert fingerprints.fingerprint_edits(none).count() == 0
    assert quality_rules.quality_verdicts(none).count() == 0


def test_each_document_is_edited_with_its_next(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "GROUP_ROWS", 3)
    texts = [(i, t) for i, t in corpus()]
    rows = fingerprints.fingerprint_edits(frame(spark, texts)).collect()
    order = sorted(texts, key=lambda x: (x[0] is None, -(x[0] or 0), x[1] or ""))
    expected = []
    for (doc_id, text), (_, after) in zip(order, order[1:] + order[:1]):
        text, after = text or "", after or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        expected.append((doc_id, len(text), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted([(r["doc_id"], r["n_chars"], r["edited_sha256"]) for r in rows], key=str) == sorted(expected, key=str)
    by_id = {r["doc_id"]: r for r in rows}
    assert by_id[1]["fingerprint"] == by_id[2]["fingerprint"] and by_id[2]["near_next"] == 1.0
    assert by_id[3]["near_next"] > 0.8 and by_id[5]["near_next"] < 0.5 and 0.1 < by_id[6]["near_edited"] < 0.7


def test_merged_sketch_is_the_sketch_of_the_whole(spark):
    a, b = made_up(8, 80), made_up(9, 80)
    row = spark.createDataFrame([(a, b)], "a string, b string").select(
        fingerprints.sketch(F.col("a")).alias("a"), fingerprints.merge(fingerprints.sketch(F.col("a")), fingerprints.sketch(F.col("b"))).alias("ab")).first()
    assert set(h for h in row["a"] if h < (1 << 40) // 4) <= set(row["ab"])


def test_quality_measures_match_plain_counting(spark):
    passage = made_up(20, 12)
    texts = [(1, made_up(21, 40)), (2, f"{passage}\n{passage}\nother words\n \nother words"), (3, None), (4, "ab#* |x " * 30), (5, "\t\x0b\r\n"),
             (6, " ".join(["same"] * 40)), (7, f"{passage} {made_up(22, 60)} {passage} tail")]
    rows = {r["doc_id"]: r for r in quality_rules.quality_verdicts(frame(spark, texts)).collect()}
    for doc_id, text in texts:
        text = text or ""
        words = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        lines = [x for x in text.split("\n") if x.translate({c: None for c in (9, 10, 11, 12, 13, 32)})]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        r = rows[doc_id]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed), doc_id
        assert not (failed and r["kept"])


def test_cutoffs_follow_the_group(spark):
    plain = [(i, made_up(i, 60)) for i in range(40)]
    junk = (99, " ".join(w + "###" for w in made_up(99, 60).split()))
    kept = {r["doc_id"] for r in quality_rules.keep_good(frame(spark, [*plain, junk])).collect()}
    assert kept == set(range(40))
    symbols = [(i, " ".join(w + "#" * (i % 3 + 1) for w in made_up(i, 60).split())) for i in range(40)]
    assert quality_rules.keep_good(frame(spark, symbols)).count() == 40
