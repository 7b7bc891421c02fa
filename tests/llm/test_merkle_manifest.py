"""The Merkle manifest against a tree built in one piece, on rows made up for the tests."""

from hashlib import sha256
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from shelfline.llm import merkle_manifest

FIELDS = ["doc_id", "lang", "text"]


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes):
    """The root of some nodes and each one's siblings."""
    beside, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            run = nodes[place // 2 * 2:place // 2 * 2 + 2]
            beside[i] += [n for k, n in enumerate(run) if k != place % 2]
            at[i] = place // 2
        nodes = [digest(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    rows = sorted(rows, key=lambda r: ((r[1] is not None, (r[1] or "").encode()), (r[0] is not None, r[0] or 0), leaf(r)))
    groups = [[leaf(r) for r in part] for _, part in groupby(rows, key=lambda r: r[1])]
    roots = [tree(part) for part in groups]
    root, upper = tree([r for r, _ in roots])
    return sorted((digest_, subroot, root, tuple(own + above))
                  for part, (subroot, beside), above in zip(groups, roots, upper) for digest_, own in zip(part, beside))


ROWS = ([(i, "en", f"text {i}") for i in range(37)] + [(100 + i, "dé", "é" * i) for i in range(9)] + [(200, "fr", "lone")]
        + [(i, None, None) for i in range(300, 304)] + [(i, "", "") for i in range(3)] + [(5, "en", "text 5"), (None, "en", "no id")])


@pytest.mark.parametrize("levels", [2, 8])
def test_tree_matches_one_built_in_one_piece(spark, levels):
    docs = spark.createDataFrame([(*r, "x", 1) for r in ROWS], "doc_id long, lang string, text string, tree string, pos int").repartition(7)
    edits = {"text": F.when(F.col("doc_id") % 5 == 0, F.concat("text", F.lit("!"))).otherwise(F.col("text"))}
    found = merkle_manifest.manifest(docs, "lang", "doc_id", FIELDS, edits, levels).collect()
    assert sorted((r.leaf, r.subroot, r.root, tuple(r.proof)) for r in found) == expected(ROWS)
    for r in found:
        changed = r.key is not None and r.key % 5 == 0 and r.key != 300
        assert (r.folded_root == r.root) == (not changed) == (r.copied is None)
    # A version's root is that of a tree built over the changed rows, where only one row changed.
    ten = next(r for r in found if r.key == 10)
    assert ten.folded_root == ten.copied[-1] == expected([(*r[:2], r[2] + "!") if r[0] == 10 else r for r in ROWS])[0][2]


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    row = merkle_manifest.manifest(one, "lang", "doc_id", FIELDS).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == []
    assert merkle_manifest.manifest(one.limit(0), "lang", "doc_id", FIELDS).count() == 0
