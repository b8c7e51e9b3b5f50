"""Benchmark passages in texts against a search that tries every window at every place."""

from __future__ import annotations

import random
import re

import pytest

from clickpulse.llm.benchmarks import ItemAutomaton, benchmark_hits, without_benchmark_text, words


def plain_words(text):
    lowered = "".join(c.lower() if c < "\x80" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def plain_hits(text, items, window):
    body, hit, found = plain_words(text), set(), set()
    for item, passage in items:
        parts = plain_words(passage)
        for i in range(max(1, len(parts) - window + 1) if parts else 0):
            run = parts[i:i + window]
            for at in range(len(body) - len(run) + 1):
                if body[at:at + len(run)] == run:
                    hit.update(range(at, at + len(run)))
                    found.add("" if item is None else str(item))
    return len(body), sorted(hit), sorted(found)


def covered(spans):
    return [w for a, b in zip(spans[::2], spans[1::2]) for w in range(a, b)]


def test_words_are_split_at_ascii_signs_only():
    text = "Don't STOP_now, ÉCOLE\xa0über-2x \x85 日本。\tend"
    assert [w.decode() for w in words(text.encode())] == plain_words(text)


@pytest.mark.parametrize("letters, window", [("ab", 3), ("abc", 4), ("abcde", 3)])
def test_automaton_finds_what_a_plain_search_finds(letters, window):
    rng = random.Random(len(letters) * window)
    for _ in range(150):
        items = [(str(i), " ".join(rng.choices(letters, k=rng.randint(0, 9)))) for i in range(rng.randint(0, 6))]
        text = " ".join(rng.choices(letters + "z", k=40))
        spans, found = ItemAutomaton([(i, t.encode().split()) for i, t in items], window).scan(text.encode().split())
        _, hit, names = plain_hits(text, items, window)
        assert ([w for a, b in spans for w in range(a, b)], sorted(found)) == (hit, names)
        assert all(b < c for (_, b), (c, _) in zip(spans, spans[1:]))


ITEMS = [(1, "The quick brown fox jumps over the lazy dog, again and again."), (2, "Seven ÉTÉS of rain"), (3, None), (4, "?!"),
         (None, "nobody knows this one"), (10, "brown fox jumps over the lazy dog again and again"), (1, "short one")]
ROWS = [(1, "x THE quick-brown fox\njumps over the lazy dog (again and again) y", "a"), (2, None, "b"), (3, "", "c"),
        (4, "seven ÉTÉS of rain; Seven étés of rain", None), (None, "nobody knows this one nobody knows this one", "d"),
        (5, "fox jumps over the lazy dog", "e"), (5, "short one " * 3 + "word " * 30000 + "short one", "f"),
        (6, "the quick brown fox jumps over the lazy dog again", "g")]


@pytest.mark.parametrize("block_words", [1 << 20, 12])
def test_hits_of_odd_rows_in_one_block_and_in_several(spark, block_words):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    got = benchmark_hits(docs, items, block_words=block_words).collect()
    assert len(got) == len(ROWS)
    by_text = {r["text"]: r["hits"] for r in got}
    for _, text, _ in ROWS:
        n, hit, found = plain_hits(text, ITEMS, 10)
        hits = by_text[text]
        assert (hits["n_words"], hits["n_hit"], covered(hits["spans"]), hits["items"]) == (n, len(hit), hit, found)


def test_no_items_and_no_documents(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, hits string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert {r["hits"]["n_hit"] for r in benchmark_hits(docs, items.limit(0)).collect()} == {0}
    assert benchmark_hits(docs.limit(0), items).count() == 0


def test_passages_are_cut_out_of_texts(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, item_id string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    kept = without_benchmark_text(docs, items, most=0.9)
    assert kept.columns == docs.columns
    assert {r["text"] for r in kept.collect()} == {
        "x ) y", None, "", "; Seven étés of rain", "fox jumps over the lazy dog", " " + "word " * 30000}
