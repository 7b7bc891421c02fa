"""Passages of earlier documents against brute force, on texts made up for the tests."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa

from shelfline.llm import recompression
from shelfline.llm.shingles import word_hashes

DOCS = "doc_id long, text string, id string, copy string, runs int"


def made_up(seed, count, kinds=300):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(kinds)}" for _ in range(count))


def corpus():
    base, notice = made_up(1, 400), made_up(2, 70)
    edited = base.split()
    edited[200] = "changed"
    return [(10, base), (11, base), (12, " ".join(edited)), (3, made_up(3, 60) + "\n" + notice + "\t" + made_up(4, 60)),
            (13, notice + "  " + made_up(5, 300)), (14, made_up(6, 40) + " " + notice), (15, " ".join(notice.split()[:50])),
            (16, " ".join(notice.split()[:49])), (17, "la " * 130), (18, "la " * 60), (19, "x " + "la " * 50 + "y"), (20, "a b " * 70),
            (21, "b a " * 50), (22, None), (23, ""), (24, "é ü " * 55), (5, "é ü " * 52), (None, base), (None, made_up(7, 80)),
            (25, made_up(8, 90)), (25, made_up(8, 90)), (25, made_up(8, 90) + " end"), (26, made_up(9, 20000, 4000)),
            (27, " ".join(made_up(9, 20000, 4000).split()[7000:7100]))] + [
            (100 + i, f"{made_up(200 + i, 40)} {notice} {made_up(300 + i, 40)}") for i in range(25)]


def expected(texts):
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in texts]
    order = [float("inf") if i is None else i for i, _ in texts]
    first = {}
    for at, some in zip(order, words):
        for i in range(len(some) - 49):
            window = tuple(some[i:i + 50])
            first[window] = min(at, first.get(window, at))
    rows = []
    for (doc_id, _), at, some in zip(texts, order, words):
        gone = set()
        for i in range(len(some) - 49):
            if first[tuple(some[i:i + 50])] < at:
                gone.update(range(i, i + 50))
        rows.append((doc_id, len(some), len(gone), sha256(" ".join(w for i, w in enumerate(some) if i not in gone).encode()).hexdigest()))
    return sorted(rows, key=str)


def test_removal_matches_brute_force(spark):
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in corpus()], DOCS).repartition(5)
    assert sorted([tuple(r) for r in recompression.remove_earlier_passages(docs).collect()], key=str) == expected(corpus())
    assert recompression.remove_earlier_passages(docs.limit(0)).count() == 0


def test_few_words_in_many_orders(spark):
    """Texts of two or three different words, where runs and repeated pairs are common."""
    texts = [(i, " ".join(random.Random(i).choices(["a", "b", "c"][:2 + i % 2], weights=[9, 1, 1][:2 + i % 2], k=70))) for i in range(40)]
    texts += [(100 + i, texts[i][1][20:] + " a" * i) for i in range(40)]
    docs = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in texts], DOCS)
    assert sorted([tuple(r) for r in recompression.remove_earlier_passages(docs).collect()], key=str) == expected(texts)


def test_equal_windows_have_equal_owners():
    """Whatever surrounds a window, its owner has the same name and the same place in it."""
    for seed in range(60):
        window = made_up(seed, 50, 2 + seed % 40)
        texts = [window, *(f"{made_up(seed + k, k, 9)} {window} {made_up(seed - k, 31 - k, 9)}" for k in range(1, 30, 4))]
        words, bounds = word_hashes(pa.array(texts))
        name, _, _, start, _ = recompression.owned_runs(words, bounds)
        at = [int(bounds[i] + len(t.split(window)[0].split())) for i, t in enumerate(texts)]
        assert len({int(name[np.searchsorted(start, a, side="right") - 1]) for a in at}) == 1
