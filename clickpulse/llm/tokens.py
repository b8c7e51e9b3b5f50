"""Byte-pair encoding and decoding of whole texts with a public tokenizer file.

Most text repeats its words, so each task encodes a word once and remembers it.
Long text is cut in halves, again and again, and the pieces are encoded in
parallel.  A cut may go through a word; so on the way back, a window around each
join is encoded anew and grows until it agrees with both sides.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from clickpulse.sources.tables import read_table

#: Characters in a piece that is encoded at once.
PIECE = 1 << 15
#: Characters on each side of a join that are encoded anew at first.
WINDOW = 128
#: Words that a task remembers, and the longest word worth remembering.
REMEMBERED, LONGEST = 1 << 18, 256

# White space as tokenizers know it; Python also counts U+001C to U+001F.
_SPACE, _SOLID = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
#: A word with the space before it, or white space that belongs to no word.
_UNITS = re.compile(rf" ?{_SOLID}+|{_SPACE}+(?!{_SOLID})|{_SPACE}")
#: Latin letters before punctuation are encoded apart from it; an apostrophe may bind them.
_PARTS = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[!-&(-/:-@\[-`{-~]|\Z)|.+", re.S)
_LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
_BLANK = re.compile(r"[ \t-\r]+")
#: White space other than single spaces and line breaks between words; NUL marks cuts.
_UNEVEN = re.compile(r"[ \n][ \n]|[\x00\t\x0b-\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
#: White space of more than one byte.
_WIDE = "[\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
#: For each byte, whether it is a Latin letter, or punctuation that is never bound to one.
_IS_LETTER, _IS_MARK = (np.array([bool(re.match(kind, chr(b))) for b in range(256)]) for kind in (
    "[A-Za-z]", r"[!-&(-/:-@\[-`{-~]"))


def stretches(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``values[start:start + size]`` of all starts and sizes, one after the other."""
    ends = np.cumsum(sizes)
    at = np.repeat(starts - ends + sizes, sizes)
    at += np.arange(len(at))
    return values[at]


def _without_cache(tokenizer: Tokenizer) -> models.Model:
    """The tokenizer's byte-pair model, which need not remember words that are remembered here."""
    if not isinstance(tokenizer.model, models.BPE):
        return tokenizer.model
    model = {k: v for k, v in json.loads(tokenizer.to_str())["model"].items() if k != "type" and v is not None}
    return models.BPE(**model | {"merges": [tuple(m) for m in model["merges"]]}, cache_capacity=0)


class WordEncoder:
    """Encodes text word by word and remembers the ids of each word."""

    def __init__(self, path: str, remembered: int = REMEMBERED):
        self._remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self._keeps_space = bool(self.tokenizer.encode(" ", add_special_tokens=False).ids)
        #: No special token that a cut goes through reaches further than this.
        self._special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self._reach = max(map(len, self._special), default=0)
        pre = self.tokenizer.pre_tokenizer
        self._model, self._bytes = None, {}
        if (self.tokenizer.normalizer is None and isinstance(pre, pre_tokenizers.ByteLevel) and not pre.add_prefix_space
                and pre.use_regex and not any(map(_LETTERS.fullmatch, self._special))):
            # Such a tokenizer gives a word of letters to its model as it is, in its own alphabet of bytes.
            self._model = _without_cache(self.tokenizer)
            self._bytes = {i: pre.pre_tokenize_str(chr(i))[0][0] for i in range(256) if _LETTERS.fullmatch(chr(i)) or i == 32}
        #: Words met lately, and those met before them; the latter go when the former fill up.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    def _units(self, text: str) -> list[str]:
        if not self._keeps_space:
            return _BLANK.split(text)
        if not any(t in text for t in self._special):
            if _UNEVEN.search(text):
                return _UNITS.findall(text)
            return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")  # the same units, but faster
        # White space before a special token is the end of its stretch of text.
        stretches = re.split(f"({'|'.join(map(re.escape, self._special))})", text)
        return [u for i, t in enumerate(stretches) for u in ([t] if i % 2 else _UNITS.findall(t))]

    def _spell(self, words: list[str], found: dict[str, bytes]) -> None:
        """Add the ids of words of letters, which need only the tokenizer's model."""
        tokenize, space = self._model.tokenize, self._bytes[32]
        for word in words:
            spelled = word.replace(" ", space) if word.isascii() else word.translate(self._bytes)
            found[word] = array("i", [t.id for t in tokenize(spelled)]).tobytes()

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Ids of new words; their parts are remembered too."""
        known, older, fresh = self._known, self._older, {}
        for word in [w for w in words if w in older]:
            fresh[word] = older.pop(word)
        known.update(fresh)
        words = words - fresh.keys() if fresh else words
        if self._model:
            plain = [w for w in words if _LETTERS.fullmatch(w)]
            self._spell(plain, fresh)
            words = words.difference(plain)
        parts = {w: _PARTS.findall(w) if len(w) <= LONGEST else [w] for w in words}
        new = {p for ps in parts.values() for p in ps if p not in known and p not in fresh}
        if self._model:
            plain = [p for p in new if _LETTERS.fullmatch(p)]
            self._spell(plain, fresh)
            new.difference_update(plain)
        new = list(new)
        for part, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            fresh[part] = array("i", e.ids).tobytes()
        for word, ps in parts.items():
            if len(ps) != 1:
                fresh[word] = b"".join([fresh[p] if p in fresh else known[p] for p in ps])
        known.update(fresh if len(max(fresh, key=len, default="")) <= LONGEST else
                     {w: i for w, i in fresh.items() if len(w) <= LONGEST})
        return fresh

    def _found(self, units: list[str]) -> list[bytes]:
        """Ids of each unit."""
        if len(self._known) > self._remembered // 2:
            self._known, self._older = {}, self._known
        found = list(map(self._known.get, units))
        if None in found:
            new = self._learn({u for u, f in zip(units, found) if f is None})
            found = [(new[u] if u in new else self._known[u]) if f is None else f for u, f in zip(units, found)]
        return found

    def ids(self, text: str) -> np.ndarray:
        """Token ids of a text, without special tokens around it."""
        return np.frombuffer(b"".join(self._found(self._units(text))), "<i4")

    def _cuts(self, texts: pa.Array, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Where the units of all texts begin in their bytes; ``ends`` has the start of the first text and the end of each."""
        begins, first = np.zeros(len(data) + 1, bool), np.zeros(len(data) + 1, bool)
        first[ends] = begins[ends] = True
        solid = np.append((data != 32) & (data - 9 > 4), False)  # bytes below 9 wrap round
        at = np.flatnonzero(~solid[:-1])
        begins[at[(at == 0) | solid[at - 1]]] = True
        last = at[solid[at + 1] & ~first[at + 1]]
        if not self._keeps_space:
            begins[last + 1] = True
            return np.flatnonzero(begins)
        # The last space before a word belongs to it; other white space there is a unit of its own.
        begins[last] = True
        begins[last[data[last] != 32] + 1] = True
        if self._model:
            at = np.flatnonzero(_IS_MARK[data])
            at = at[at > 1]
            before = data[at - 1]
            accented = (data[at - 2] == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
            begins[at[_IS_LETTER[before] | accented]] = True
        odd = pc.match_substring_regex(texts, "|".join([_WIDE, *map(re.escape, self._special)]))
        for i in np.flatnonzero(odd.to_numpy(zero_copy_only=False)):
            begins[ends[i] + 1:ends[i + 1]] = False
            begins[ends[i] + np.cumsum([len(u.encode()) for u in self._units(texts[i].as_py())])] = True
        return np.flatnonzero(begins)

    def batch(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of many texts, one after the other, and how many each text has.

        Each different word of the batch is looked up once.
        """
        texts = texts.cast(pa.string())
        ends = np.frombuffer(texts.buffers()[1], "i4")[texts.offset:texts.offset + len(texts) + 1]
        if ends[0] == ends[-1]:
            return np.empty(0, "<i4"), np.zeros(len(texts), "i8")
        data, ends = np.frombuffer(texts.buffers()[2], "u1")[ends[0]:ends[-1]], ends - ends[0]
        cuts = self._cuts(texts, data, ends).astype("i4")
        units = pa.StringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        found = self._found(units.dictionary.to_numpy(zero_copy_only=False).tolist())
        sizes = np.fromiter(map(len, found), "i8", len(found)) // 4
        unit = units.indices.to_numpy()
        ids = stretches(np.frombuffer(b"".join(found), "<i4"), (np.cumsum(sizes) - sizes)[unit], sizes[unit])
        before = np.append(0, np.cumsum(sizes[unit]))  # ids before each unit
        return ids, np.diff(before[np.searchsorted(cuts, ends)])

    def _spans(self, text: str, at: int) -> list[tuple[int, int, int]]:
        """``(start, end, id)`` of each token of a short text that begins at ``at``."""
        e = self.tokenizer.encode(text, add_special_tokens=False)
        return [(at + a, at + b, i) for (a, b), i in zip(e.offsets, e.ids)]

    def join(self, left: tuple[str, np.ndarray], right: tuple[str, np.ndarray],
             window: int = WINDOW) -> tuple[str, np.ndarray]:
        """Text and ids of two neighbouring pieces put together.

        The encoded window takes over where two tokens in a row are the same in it
        and in the piece, on either side.  At worst it grows to the whole of both.
        """
        (a, a_ids), (b, b_ids) = left, right
        while True:
            tail, head = a[-window:], b[:window]
            over = self._spans(tail + head, -len(tail))
            drop_a, begin = len(a_ids), 0
            if len(tail) < len(a):
                drop_a, begin = _agreed(self._spans(tail, -len(tail))[::-1], over[::-1], a_ids[::-1], self._reach)
                begin = len(over) - begin
            drop_b, end = len(b_ids), len(over)
            if len(head) < len(b):
                drop_b, end = _agreed(self._spans(head, 0), over, b_ids, self._reach)
            if drop_a >= 0 and drop_b >= 0 and begin <= end:
                middle = np.array([i for _, _, i in over[begin:end]], "<i4")
                return a + b, np.concatenate([a_ids[:len(a_ids) - drop_a], middle, b_ids[drop_b:]])
            window *= 2

    def joined(self, pieces: list[tuple[str, np.ndarray]], window: int = WINDOW) -> np.ndarray:
        """Ids of a text from its pieces in order, joined pair by pair."""
        while len(pieces) > 1:
            pairs = [self.join(*pieces[i:i + 2], window) for i in range(0, len(pieces) - 1, 2)]
            pieces = pairs + pieces[2 * len(pairs):]
        return pieces[0][1]


def _agreed(side: list[tuple[int, int, int]], over: list[tuple[int, int, int]], ids: np.ndarray,
            reach: int) -> tuple[int, int]:
    """Where a piece and the window over its edge first have the same two tokens in a row.

    All lists run away from the join: ``ids`` of the piece, ``side`` its edge
    encoded alone, which gives positions as far as it matches ``ids``, and ``over``
    the window.  Tokens within ``reach`` characters of the join may belong to a
    special token that it cuts and don't count.  Returns how many tokens of ``ids`` to drop and the place in
    ``over``; -1 if they never agree.
    """
    n = min(len(side), len(ids))
    differs = np.flatnonzero(np.array([i for _, _, i in side[:n]], "i8") != ids[:n])
    places: dict[tuple, int] = {}
    for j, two in enumerate(zip(over, over[1:])):
        places[two] = -1 if two in places else j  # bytes of one character can repeat
    for k, two in enumerate(zip(side, side[1:int(differs[0]) if len(differs) else n])):
        if places.get(two, -1) >= 0 and min(abs(two[0][0]), abs(two[0][1])) >= reach:
            return k, places[two]
    return -1, 0


@cache
def encoder(path: str, remembered: int = REMEMBERED) -> WordEncoder:
    """One encoder for each tokenizer file and Python process."""
    return WordEncoder(path, remembered)


def _halves(text: str, piece: int) -> list[str]:
    """The text cut in halves until no part is longer than ``piece``."""
    if len(text) <= piece:
        return [text]
    middle = len(text) // 2
    return _halves(text[:middle], piece) + _halves(text[middle:], piece)


def encoded(docs: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text",
            piece: int = PIECE, window: int = WINDOW) -> DataFrame:
    """Token ids of every whole text: ``doc_id, ids``.

    The ids are those that the tokenizers library gives for the text without
    special tokens around it.  A null text counts as empty and has no ids; rows
    with repeated or null ids are encoded one by one.  ``tokenizer`` is a file that
    every executor can open.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    out = T.StructType([rows.schema["doc_id"], T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = [encoder(tokenizer).ids(t) for t in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *map(len, ids)])
            flat = np.concatenate([np.empty(0, "<i4"), *ids])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(
                pa.array(ends, pa.int32()), pa.array(flat))], ["doc_id", "ids"])

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield (batch.assign(text=[_halves(t, piece) for t in batch["text"]],
                                part=[range(len(_halves(t, piece))) for t in batch["text"]])
                   .explode(["text", "part"]).astype({"part": "int32"}))

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        ids = encoder(tokenizer).joined(list(zip(parts["text"], parts["ids"])), window)
        return pd.DataFrame({"doc_id": parts["doc_id"].iloc[:1], "ids": [ids]})

    long = F.length("text") > piece
    # As text, large ids stay exact beside nulls in pandas.
    named = rows.where(long).withColumn("doc_id", F.col("doc_id").cast("string"))
    pieces = (named.withColumn("row", F.monotonically_increasing_id())
              .mapInPandas(cut, T.StructType([*named.schema.fields, T.StructField("row", T.LongType()),
                                              T.StructField("part", T.IntegerType())]))
              .repartition("row", "part"))
    ids = F.pandas_udf(lambda texts: pd.Series([encoder(tokenizer).ids(t) for t in texts]), "array<int>")
    joined = pieces.withColumn("ids", ids("text")).groupBy("row").applyInPandas(
        join, "doc_id string, ids array<int>").withColumn("doc_id", F.col("doc_id").cast(out["doc_id"].dataType))
    return rows.where(~long).mapInArrow(whole, out).unionByName(joined)


def decoded(ids: str, tokenizer: str):
    """The text of a column of token ids, special tokens included."""
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return pd.Series(_decoder(tokenizer)(column), dtype=object)

    return texts(ids)


@cache
def _decoder(path: str):
    tokenizer = encoder(path).tokenizer
    if tokenizer.decoder is not None:
        return lambda column: tokenizer.decode_batch([list(ids) for ids in column], skip_special_tokens=False)
    # Without a decoder of its own, a tokenizer puts spaces between tokens.
    names = np.array([tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())], dtype=object)
    return lambda column: [" ".join(names[ids]) for ids in column]


def document_round_trips(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of tokens and digests of ids and decoded text for every document.

    ``tokenizer_dir`` holds ``word_bpe_49k.json``; the default is ``$TOKENIZER_DIR``.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    ids = encoded(read_table(spark, data_dir, "documents"), path)
    return ids.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(decoded("ids", path), 256).alias("decoded_sha256"))
