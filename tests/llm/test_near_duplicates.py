"""SimHash and vector near-duplicates against comparisons of all pairs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from clickpulse.llm import components
from clickpulse.llm.components import connected_components
from clickpulse.llm.embeddings import near_duplicate_vectors
from clickpulse.llm.simhash import _links, golay_keys, near_duplicates, without_near_duplicates
from clickpulse.llm.storage import stored


def smallest_reachable(nodes, linked):
    """Smallest node reachable from each, by comparing all pairs."""
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_words_two_bits_apart_share_a_codeword():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    keys = golay_keys(words)
    for i, j in [(0, 0), (3, 3), (0, 22), (5, 11), (21, 22)]:
        other = golay_keys(words ^ (1 << i) ^ ((1 << j) if j != i else 0))
        assert (keys[:, :, None] == other[:, None, :]).any(axis=(1, 2)).all()
    assert {len(set(k)) for k in keys.tolist()} == {1, 6}


def test_links_join_what_all_pairs_join(spark):
    rng = random.Random(2)
    crowd = rng.getrandbits(63)
    prints = {crowd ^ (1 << i) ^ (1 << j) for i in range(0, 40, 2) for j in range(1, 20, 2)} | {crowd, 0, 3, 7, -1}
    prints |= {p ^ (1 << rng.randrange(63)) for p in [rng.getrandbits(63) for _ in range(30)] for _ in range(3)}
    for distance in (0, 1, 2):
        links = _links(spark.createDataFrame([(p,) for p in prints], "print long"), distance)
        found = dict(connected_components(links).collect())
        want = smallest_reachable(sorted(prints), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= distance)
        assert {p: found.get(p, p) for p in prints} == want


def test_texts_without_words_and_repeated_rows(spark):
    long = "one two three four five six seven " * 3000
    rows = [(5, None), (4, ""), (9, " \n\t"), (7, "Same Words here"), (3, "same words\there"), (3, "same words here"),
            (None, "same words here"), (8, long), (2, long + " end"), (6, "two words")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows],
                                 "doc_id long, text string, fingerprint string, component_id string")
    got = sorted((tuple(r) for r in near_duplicates(docs).collect()), key=str)
    assert len(got) == len(rows)
    groups = {i: c for i, _, c in got}
    assert [groups[i] for i in (4, 5, 9)] == [4, 4, 4] and groups[7] == groups[3] == groups[None] == 3
    assert groups[8] == groups[2] == 2 and groups[6] == 6
    assert {f for i, f, _ in got if i in (4, 5, 9)} == {"0" * 16}
    one_each = without_near_duplicates(docs.where("doc_id is not null").dropDuplicates(["doc_id"]))
    assert one_each.columns == docs.columns and {r.doc_id for r in one_each.collect()} == {2, 3, 4, 6}
    assert near_duplicates(docs.limit(0)).count() == 0


def test_one_row_stays_of_each_component_with_null_and_repeated_ids(spark):
    rng = random.Random(8)
    a, b, c, d, e = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(60)) for _ in range(5))
    rows = [(None, a), (None, b), (None, b), (1, c), (1, c), (2, d), (2, e), (3, e), (None, d)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("row", F.lit("x"))
    for stage in (without_near_duplicates, lambda docs: corpus_pipeline.keep_one_of_each(spark, docs, "")):
        kept = stage(docs)
        assert kept.columns == docs.columns
        assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == sorted(
            [(None, a), (None, b), (1, c), (2, d), (2, e)], key=str)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(200, 260)] + [(260, 7), (5, 5), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in (7, *range(200, 261))} == {7}
    assert set(found) == {*range(100, 161), 7, *range(200, 261)}


def test_long_chain_in_order_of_its_ids_takes_few_rounds(spark, monkeypatch):
    written = []
    monkeypatch.setattr(components, "stored", lambda df, purpose: written.append(purpose) or stored(df, purpose))
    chain = spark.range(10_000).select("id", (F.col("id") + 1).alias("next"))
    found = components.connected_components(chain, "id", "next")
    assert found.agg(F.count("*"), F.count_distinct("node"), F.max("root")).first() == (10_001, 10_001, 0)
    assert written.count("hooks") < 30


def test_vectors_link_as_all_pairs_do(spark):
    rng = np.random.default_rng(3)
    seeds = rng.standard_normal((40, 16))
    near = np.concatenate([seeds, seeds[:15] + 0.08 * rng.standard_normal((15, 16)),
                           seeds[0] + 0.15 * rng.standard_normal((80, 16))]).astype("f4")
    rows = [(i, v.tolist(), int(i % 2 if i < 40 else 0)) for i, v in enumerate(near)]
    rows += [(900, rows[0][1], 0), (901, rows[0][1], 0), (902, rows[0][1], None), (903, None, 0), (904, [0.0] * 16, 0),
             (905, [float("nan")] * 16, 0), (906, [1.0, None], 0), (907, [1.0, 2.0], 0), (908, [], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("n", F.lit(1))
    got = {r.vec_id: r for r in near_duplicate_vectors(table).collect()}
    sound = {i: (np.array(v, "f8") / np.linalg.norm(np.array(v, "f8")), k) for i, v, k in rows if i < 902}
    linked = {(a, b) for a, (v, k) in sound.items() for b, (w, m) in sound.items() if a != b and k == m and v @ w >= 0.93}
    roots = smallest_reachable(sorted(sound), lambda a, b: (a, b) in linked)
    for i, row in got.items():
        assert row.n_links == sum(a == i for a, _ in linked) and row.component_id == roots.get(i, i)
        assert row.kept == (row.component_id == i)
    assert len(got) == len(rows) and near_duplicate_vectors(table.limit(0)).count() == 0


def test_separate_pairs_are_found_among_many_vectors(spark):
    rng = np.random.default_rng(9)
    vectors = rng.standard_normal((8000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    first, aside = vectors[:600], rng.standard_normal((600, 64))
    aside -= (aside * first).sum(axis=1, keepdims=True) * first
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    vectors[600:1200] = 0.801 * first + (1 - 0.801 ** 2) ** 0.5 * aside
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)],
                                  "vec_id long, embedding array<double>, label int")
    found = near_duplicate_vectors(table, threshold=0.8).where("component_id = vec_id - 600 and n_links = 1").count()
    assert found >= 0.99 * 600
