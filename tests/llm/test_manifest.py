"""The manifest against a plain tree that hashes everything anew for each changed row."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from clickpulse.llm.manifest import Shape, audited

FIELDS = ["id", "lang", "size", "text"]
SCHEMA = "id long, lang string, size long, text string, size_now long, root string, tree string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def plain_tree(nodes, fanout, place=None):
    """The root, and the siblings on the way up from ``place``."""
    beside = []
    while len(nodes) > 1:
        if place is not None:
            first = place - place % fanout
            beside += nodes[first:place] + nodes[place + 1:first + fanout]
            place //= fanout
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], beside


def plain_audit(rows, fanout):
    order = lambda v: (v is not None, v)
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((order(row[0]), plain_leaf(row[:4]), row))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    leaves = {g: sorted(groups[g], key=lambda x: x[:2]) for g in names}
    roots = [plain_tree([x[1] for x in leaves[g]], fanout)[0] for g in names]
    root = plain_tree(roots, fanout)[0]
    out = []
    for at, g in enumerate(names):
        nodes = [x[1] for x in leaves[g]]
        for i, (_, leaf, row) in enumerate(leaves[g]):
            new = plain_tree([*nodes[:i], plain_leaf([row[0], row[1], row[4], row[3]]), *nodes[i + 1:]], fanout)[0]
            folded = plain_tree([*roots[:at], new, *roots[at + 1:]], fanout)[0]
            proof = plain_tree(nodes, fanout, i)[1] + plain_tree(roots, fanout, at)[1]
            out.append((row[0], leaf, roots[at], root, digest(*proof), folded, folded == root))
    return out


def made_rows():
    rows = [((1 << 60) + i if i % 3 else i, ["de", "en", None, "", "é", "zz"][min(i % 9, 5)], i if i % 5 else None,
             "é text " * (i % 4) if i % 7 else None, None, "x", "y") for i in range(90)]
    rows = [(*r[:4], r[2] if i % 4 or r[2] is None else r[2] + 1, *r[5:]) for i, r in enumerate(rows)]
    alone = (5, "alone", 1, "a lone row", 2, None, None)
    return [*rows, alone, (None, "de", 1, "no id", 1, "", ""), (None, "de", 2, "no id", None, "", ""), rows[10], rows[10], rows[10]]


@pytest.mark.parametrize("shape", [Shape(2, 2), Shape(2, 10), Shape(3, 1)])
def test_audit_equals_plain_trees(spark, shape):
    rows = made_rows()
    got = audited(spark.createDataFrame(rows, SCHEMA), FIELDS, "lang", "id", {"size": "size_now"}, shape)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(plain_audit(rows, shape.fanout), key=str)


def test_single_row_and_no_rows(spark):
    rows = spark.createDataFrame(made_rows(), SCHEMA)
    (one,) = audited(rows.where("lang = 'alone'"), FIELDS, "lang", "id").collect()
    assert one["leaf"] == one["subroot"] == one["root"] == one["folded_root"] and one["verified"]
    assert one["proof_sha256"] == digest("")
    assert audited(rows.where(F.lit(False)), FIELDS, "lang", "id").collect() == []
