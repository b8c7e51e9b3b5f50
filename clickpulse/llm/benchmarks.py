"""Passages of benchmark items in training texts, found with a suffix automaton of the items.

The automaton knows every run of words of every item.  A document is read once,
word by word; the automaton says how many words up to here stand in an item in
the same order.  Where that reaches the window, or a whole shorter item, the
words are hits.  The cost of a document depends on its length only, not on the
number of items.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from math import ceil
from uuid import uuid4

import pandas as pd
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored
from clickpulse.sources.tables import read_table

#: Consecutive words that make a hit; a shorter item is a hit as a whole.
WINDOW = 10
#: Words of items in one automaton, about 0.7 GB in each Python worker.
BLOCK_WORDS = 1 << 20
#: Words in one piece of a long item.
PIECE_WORDS = 1 << 14

#: Lower-cases A-Z and turns every other ASCII character but digits and letters into a space.
_FOLD = bytes(c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())
_WORD = regex.compile(rb"[0-9A-Za-z\x80-\xff]+")


def words(text: bytes | None) -> list[bytes]:
    """Lower-case words of a UTF-8 text: digits, ASCII letters and all non-ASCII characters."""
    return (text or b"").translate(_FOLD).split()


class ItemAutomaton:
    """Generalised suffix automaton over the words of many items.

    State 0 is the empty run.  ``longest`` is the length of a state's longest run,
    ``link`` the state of its longest ending that occurs in more places.
    """

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int = WINDOW):
        self.go: list[dict[bytes, int]] = [{}]
        self.longest, self.link, self.window = [0], [-1], window
        for _, body in items:
            state = 0
            for word in body:
                state = self._extend(state, word)
        self._mark(items)

    def _new(self, longest: int, go: dict[bytes, int], link: int) -> int:
        self.go.append(go)
        self.longest.append(longest)
        self.link.append(link)
        return len(self.go) - 1

    def _exact(self, state: int, word: bytes) -> int:
        """The state after ``word`` whose longest run is one word longer; split off where there is none."""
        to, size = self.go[state][word], self.longest[state] + 1
        if self.longest[to] == size:
            return to
        part = self._new(size, dict(self.go[to]), self.link[to])
        self.link[to] = part
        while state >= 0 and self.go[state].get(word) == to:
            self.go[state][word] = part
            state = self.link[state]
        return part

    def _extend(self, state: int, word: bytes) -> int:
        if word in self.go[state]:
            return self._exact(state, word)
        new = self._new(self.longest[state] + 1, {}, 0)
        while state >= 0 and word not in self.go[state]:
            self.go[state][word] = new
            state = self.link[state]
        if state >= 0:
            self.link[new] = self._exact(state, word)
        return new

    def _mark(self, items: list[tuple[str, list[bytes]]]) -> None:
        """Note which items each full window, and each whole short item, belongs to."""
        n = len(self.go)
        #: State of the last ``window`` words of a state's runs, 0 where they are shorter.
        self.full = [0] * n
        self.owners: dict[int, set[str]] = defaultdict(set)
        self.whole: dict[int, set[str]] = defaultdict(set)
        order = sorted(range(1, n), key=self.longest.__getitem__)
        for s in order:
            if self.longest[s] >= self.window:
                self.full[s] = self.full[self.link[s]] or s
        for item, body in items:
            state = 0
            for word in body:
                state = self.go[state][word]
                if self.full[state]:
                    self.owners[self.full[state]].add(item)
            if 0 < len(body) < self.window:
                self.whole[state].add(item)
        #: Nearest state with a whole short item, from the state itself on along its links.
        self.short = [0] * n
        #: Matched words from which on a state has something to report.
        self.least = [1 << 62] * n
        for s in order:
            self.short[s] = s if s in self.whole else self.short[self.link[s]]
            own = self.longest[s] if s in self.whole else self.window if self.full[s] else 1 << 62
            self.least[s] = min(own, self.least[self.link[s]])

    def scan(self, body: list[bytes]) -> tuple[list[list[int]], set[str]]:
        """Hit words of a text as ``[start, stop]`` in order, without overlaps, and the items they come from."""
        go, link, longest, least = self.go, self.link, self.longest, self.least
        spans: list[list[int]] = []
        states, state, matched = set(), 0, 0
        for at, word in enumerate(body, 1):
            to = go[state].get(word)
            while to is None and state:
                state = link[state]
                matched = longest[state]
                to = go[state].get(word)
            if to is None:
                continue
            state, matched = to, matched + 1
            if matched < least[state]:
                continue
            if matched >= self.window:
                states.add(self.full[state])
                _add(spans, at - self.window, at)
            short = self.short[state]
            while short:
                if longest[short] <= matched:
                    states.add(short)
                    _add(spans, at - longest[short], at)
                short = self.short[link[short]]
        return spans, {i for s in states for found in (self.owners, self.whole) for i in found.get(s, ())}


#: The automaton that this Python process used last, by the name of its block.
_built: dict[str, ItemAutomaton] = {}


def _automaton(name: str, items: Broadcast, window: int) -> ItemAutomaton:
    if name not in _built:
        _built.clear()
        _built[name] = ItemAutomaton(items.value, window)
    return _built[name]


def _add(spans: list[list[int]], start: int, stop: int) -> None:
    while spans and spans[-1][1] >= start:
        start = min(start, spans.pop()[0])
    spans.append([start, stop])


def _blocks(items: DataFrame, item_id: str, text: str, window: int, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of about ``block_words`` words; long items in pieces that overlap by a window."""
    step = max(PIECE_WORDS, window)

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, body in zip(batch["item"], map(words, batch["text"])):
                cuts = range(0, max(1, len(body) - window + 1), step)
                parts = [body[i:i + step + window - 1] for i in cuts] if body else []
                yield pd.DataFrame({"item": item, "words": [b" ".join(p) for p in parts], "n": [len(p) for p in parts]})

    named = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"),
                         F.col(text).cast("binary").alias("text"))
    cut = stored(named.mapInPandas(pieces, "item string, words binary, n long"), "benchmark-items")
    blocks = max(1, ceil((cut.agg(F.sum("n")).first()[0] or 0) / block_words))
    for i in range(blocks):
        rows = cut.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == i).distinct().collect()
        yield [(r["item"], bytes(r["words"]).split()) for r in rows]


def benchmark_hits(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                   window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with a column ``hits``: ``n_words``, ``n_hit``, ``spans`` and ``items``.

    A word is hit if it lies in ``window`` consecutive words that also stand in an
    item, or in a whole shorter item.  ``spans`` lists the first word of each run of
    hits and the one after its last, counted from 0; ``items`` the ids, as sorted
    strings, of all items that such words come from.  Items with the same id are one;
    a null id is the empty string.  Null texts and texts without words hit nothing, as
    an empty table of items does.  A column of ``docs`` named ``hits`` is replaced.

    Only one block of items, of a fixed number of words, is in a worker's memory at a
    time.  If there are more, the documents are written again after each.
    """
    spark = docs.sparkSession
    kind = "n_words long, n_hit long, spans array<int>, items array<string>"
    nothing = F.array().cast("array<int>"), F.array().cast("array<string>")

    def search(block: list[tuple[str, list[bytes]]]):
        name, shared = uuid4().hex, spark.sparkContext.broadcast(block)

        @F.pandas_udf(kind)
        def scan(texts: pd.Series, spans: pd.Series, found: pd.Series) -> pd.DataFrame:
            automaton, out = _automaton(name, shared, window), []
            for body, old, named in zip(map(words, texts), spans, found):
                new, more = automaton.scan(body)
                if len(old):
                    both = sorted([*new, *old.reshape(-1, 2).tolist()], key=lambda s: s[1])
                    new = []
                    for start, stop in both:
                        _add(new, start, stop)
                out.append((len(body), sum(b - a for a, b in new), [x for s in new for x in s], sorted(more.union(named))))
            return pd.DataFrame(out, columns=["n_words", "n_hit", "spans", "items"])

        return scan

    for i, block in enumerate(_blocks(items, item_id, text, window, block_words)):
        before = (F.col("hits.spans"), F.col("hits.items")) if i else nothing
        docs = (stored(docs, "benchmark-hits") if i else docs).withColumn(
            "hits", search(block)(F.col(text).cast("binary"), *before))
    return docs


def without_benchmark_text(docs: DataFrame, items: DataFrame, item_id: str = "item_id", text: str = "text",
                           window: int = WINDOW, most: float = 0.5) -> DataFrame:
    """``docs`` without the passages that also stand in ``items``.

    Each run of hit words goes, with all between its first and last word.  A document
    with a larger share of hit words than ``most`` goes as a whole.
    """
    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        return pd.Series([_without(t, s) for t, s in zip(texts, spans)], dtype=object)

    found = benchmark_hits(docs, items, item_id, text, window)
    kept = found.where(F.col("hits.n_hit") <= most * F.col("hits.n_words"))
    rest = F.when(F.col("hits.n_hit") > 0, cut(F.col(text).cast("binary"), "hits.spans")).otherwise(F.col(text))
    return kept.withColumn(text, rest).select(*docs.columns)


def _without(text: bytes | None, spans: list[int]) -> str | None:
    if text is None or not len(spans):
        return None if text is None else text.decode()
    at = [m.span() for m in _WORD.finditer(text)]
    edges = [0, *(x for a, b in zip(spans[::2], spans[1::2]) for x in (at[a][0], at[b - 1][1])), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()


def document_benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document stand in the benchmark, and in which items."""
    hits = benchmark_hits(read_table(spark, data_dir, "documents").select("doc_id", "text"),
                          read_table(spark, data_dir, "benchmark"))
    return hits.select("doc_id", "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
                       F.sha2(F.concat_ws(",", "hits.items"), 256).alias("items_sha256"),
                       (F.col("hits.n_hit") > 0).alias("contaminated"))
