"""Quality counts, secrets, packing, tokens and their files on small and odd texts."""

from __future__ import annotations

import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clickpulse.llm import packing, secrets
from clickpulse.llm.quality import quality
from clickpulse.llm.token_files import compress, decompress, read_documents, read_token_files, write_token_files
from clickpulse.llm.tokens import WordEncoder, _halves, encoded, encoder

ODD = ["", None, " \n\t ", "a", "a b", "a b a b a b", "x\n\nx\n x\nx", "# * $ % & | < >", "über ñ 日本語 の 漢字 " * 9,
       "don't we'll 's 't  two   spaces\t\ttabs\r\nline\x0b\x1cx　y\xa0 z<|endoftext|>end", "é" * 999, "'" * 77 + "s" * 88]


def token_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_quality_counts_match_a_plain_model(spark):
    rng = random.Random(4)
    texts = ODD + ["".join(rng.choices(["the ", "of ", "word ", "x", "\n", "#", " "], k=rng.randint(1, 400))) for _ in range(60)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("quality", F.lit(0))
    for i, q in rows.select("doc_id", quality(F.col("text"))).collect():
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        threes = list(zip(words, words[1:], words[2:]))
        often = {t for t, n in Counter(threes).items() if n > 1}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        again = len({i + k for i, t in enumerate(threes) if t in often for k in range(3)})
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), again)
        assert tuple(q)[:5] == want
        assert q.base_failed == (len(words) < 50 or 2 * again > len(words)) and not (q.base_failed and q.kept)


def test_secret_scan_on_held_out_findings(spark):
    model = secrets.train(secrets.example_findings(spark, 2000, seed=1))
    from pyspark.ml.functions import array_to_vector
    held_out = secrets.example_findings(spark, 1000, seed=2).withColumn("features", array_to_vector("features"))
    right = model.transform(held_out).where("prediction = label").count()
    assert right >= 970
    # The credentials below are made up for this test.
    key = "0123456789abcdef0123456789abcdef01234567"
    docs = spark.createDataFrame(
        [(1, f'one token = "{key}" two token = "{key[::-1]}" end'), (1, f"in commit {key} it was"), (2, None), (3, "")],
        "doc_id long, text string").withColumn("score", F.lit(1))
    clean = secrets.redacted(docs, secrets.scan(docs, model))
    assert clean.columns == docs.columns
    assert sorted((r.doc_id, r.text or "") for r in clean.collect()) == [
        (1, f"in commit {key} it was"), (1, 'one token = "<secret>" two token = "<secret>" end'), (2, ""), (3, "")]
    assert secrets.scan(docs.limit(0), model).count() == 0


def test_secrets_in_settings_urls_and_short_passwords(spark):
    # All credentials below are made up for this test.
    key = "0123456789abcdef0123456789abcdef01234567"
    texts = [(f"API_TOKEN={key}\nPORT=8080", "API_TOKEN=<secret>\nPORT=8080"), ('password = "hunter2!Xy9#"', 'password = "<secret>"'),
             ("DB_PASSWORD=s3cr&t;Pw!\nDEBUG=1", "DB_PASSWORD=<secret>\nDEBUG=1"), (f"AWS_S3_SECRET_ACCESS_KEY={key}", "AWS_S3_SECRET_ACCESS_KEY=<secret>"),
             ("see postgres://app:Tr0ub4dor!3@db1.example.org/x", "see postgres://app:<secret>@db1.example.org/x"),
             (f"get https://example.org/v1?access_token={key}&page=2", "get https://example.org/v1?access_token=<secret>&page=2"),
             ('{"user": "ada", "password": "pa55 w0rd!"}', '{"user": "ada", "password": "<secret>"}')]
    texts += [("Passwort: Geheim12!", "Passwort: <secret>"), ("mot de passe : s3cret!9x", "mot de passe : <secret>"),
              ('contraseña = "Rio#2024x"', 'contraseña = "<secret>"'), ("API-Schlüssel: " + key, "API-Schlüssel: <secret>"),
              ("PASSWORD_OF_THE_ACCOUNT_THAT_WRITES_REPORTS_AT_NIGHT=Xy9#abc1", "PASSWORD_OF_THE_ACCOUNT_THAT_WRITES_REPORTS_AT_NIGHT=<secret>")]
    texts += [(t, t) for t in ("La clave: trabajar juntos", "Das Passwort: bitte nie weitergeben", "The password: required for all", "password = getpass()", 'token = "<secret>"', "tokens: 512", f"commit {key}",
                               "author: Ada", "DB_PASSWORD=${DB_PASSWORD}")]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)], "doc_id long, text string")
    clean = secrets.redacted(docs, secrets.scan(docs, secrets.train(secrets.example_findings(spark))))
    assert {r.doc_id: r.text for r in clean.collect()} == {i: want for i, (_, want) in enumerate(texts)}


def test_long_names_are_read_in_linear_time():
    text = "token_pass." * 200_000
    started = time.monotonic()
    assert secrets.spans(text + "=a1") == [(len(text) + 1, len(text) + 3, 0)]
    assert not [s for s in secrets.spans("secret-" * 200_000) if s[1] - s[0] < 100]
    assert time.monotonic() - started < 20


def test_best_fit_takes_the_tightest_bin_without_conflict():
    rng = random.Random(5)
    sizes = [rng.randint(0, 100) for _ in range(400)]
    groups = [(rng.choice("aaaabcdef"), rng.choice([None, *range(60)])) for _ in sizes]
    placed, bins = packing.best_fit(sizes, groups, 100), []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        free = [(100 - used, b) for b, (used, held) in enumerate(bins) if used + sizes[k] <= 100
                and not any(g is not None and (i, g) in held for i, g in enumerate(groups[k]))]
        number = placed[k][0]
        if free:
            assert 100 - bins[number][0] == min(free)[0] and (100 - bins[number][0], number) in free
        else:
            assert number == len(bins)
            bins.append((0, set()))
        assert placed[k][1] == bins[number][0]
        bins[number] = bins[number][0] + sizes[k], bins[number][1] | set(enumerate(groups[k]))


def test_every_byte_is_packed_once(spark):
    rows = [(1, 250, "a", 1), (2, 100, "a", 1), (3, 0, None, None), (3, None, None, None), (4, 60, "b", 1), (5, 40, "c", 2)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, n long, source string, dup long, bin_id string")
    bins, bytes_of = defaultdict(list), Counter()
    for r in packing.packed(docs, F.col("n"), F.col("source"), F.col("dup"), capacity=100).collect():
        bins[r.bin_id].append((r.bin_start, r.length, r.doc_id))
        bytes_of[r.doc_id] += r.length
    assert bytes_of == {1: 250, 2: 100, 3: 0, 4: 60, 5: 40}
    for held in bins.values():
        starts = np.cumsum([0, *(n for _, n, _ in sorted(held))])
        assert [s for s, _, _ in sorted(held)] == starts[:-1].tolist() and starts[-1] <= 100
    assert packing.packed(docs.limit(0), F.col("n"), F.col("source"), F.col("dup")).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_join_to_the_ids_of_the_whole(name):
    e, rng = encoder(token_file(name)), random.Random(6)
    pools = ["abcdefgh", "the quick aaaa ", "'sdtrevmll' ", "!!.,'-=≮̸", "éàüß̧", "日本語の漢字", "😀👍🏽", "0123456789", " \n\t\x1c　"]
    for _ in range(250):
        pool = "".join(rng.sample(pools, rng.randint(1, 4)))
        text = "".join(rng.choice([*pool, "hello", "don't", "<|endoftext|>"]) * rng.choice([1, 1, 7]) for _ in range(90))
        whole = e.tokenizer.encode(text, add_special_tokens=False).ids
        assert e.ids(text).tolist() == whole
        pieces = [(p, e.ids(p)) for p in _halves(text, rng.choice([7, 40]))]
        assert e.joined(pieces, rng.choice([2, 16])).tolist() == whole


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_a_batch_has_the_ids_of_each_text_and_looks_up_a_word_once(name, monkeypatch):
    e, rng, looked_up = WordEncoder(token_file(name)), random.Random(8), []
    found = e._found
    monkeypatch.setattr(e, "_found", lambda units: looked_up.append(units) or found(units))
    pools = ["abcdefgh", "the quick aaaa ", "'sdtrevmll' ", "!!.,'-=≮̸", "éàüß̧×÷.,", "日本語の漢字", "0123456789", " \n\t\x1c　\xa0\x85", " \n", " a.é'"]
    texts = [t or "" for t in ODD]
    for _ in range(400):
        pool = [*"".join(rng.sample(pools, rng.randint(1, 4))), "hello", "don't", *["<|endoftext|>"] * rng.randint(0, 1)]
        texts.append("".join(rng.choice(pool) * rng.choice([1, 1, 7]) for _ in range(rng.randint(0, 60))))
    for some in (pa.array(texts), pa.array(texts)[5:50], pa.array(texts)[:1], pa.array(texts)[:0]):
        looked_up.clear()
        ids, sizes = e.batch(some)
        want = [i.ids for i in e.tokenizer.encode_batch(some.to_pylist(), add_special_tokens=False)]
        assert sizes.tolist() == [len(i) for i in want] and ids.tolist() == [i for ids in want for i in ids]
        assert all(len(set(units)) == len(units) for units in looked_up)


def test_no_frequent_pair_is_left_in_a_block():
    rng = np.random.default_rng(9)
    for n, kinds in [(300, 3), (3000, 40), (5000, 2)]:
        symbols = compress(rng.integers(0, kinds, n).astype("i4"), frequent=8).symbols.tolist()
        assert max(Counter(zip(symbols, symbols[1:])).values()) < 8


def test_encoding_and_files_give_back_every_id(spark, scratch_dir):
    path = token_file("byte_bpe_50k.json")
    rows = [(i // 2 if i else None, t) for i, t in enumerate([*ODD, "no space " * 400, "n" * 3000])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    tokenizer = encoder(path).tokenizer
    want = sorted((str(i), tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in rows)
    assert sorted((str(r.doc_id), r.ids) for r in encoded(docs, path, piece=100, window=4).collect()) == want
    write_token_files(docs, path, f"{scratch_dir}/token-files", block_ids=500)
    read = sorted((r.start, r.doc_id, np.frombuffer(r.ids, "<i4").tolist()) for r in
                  read_token_files(spark, f"{scratch_dir}/token-files").collect())
    assert sorted((str(i), ids[:-1]) for _, i, ids in read) == want and {ids[-1] for *_, ids in read} == {0}
    assert [s for s, *_ in read] == np.cumsum([0, *(len(ids) for *_, ids in read)])[:-1].tolist()
    assert [i for _, i, _ in read] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)


def test_any_stretch_of_a_block_decodes_alone():
    rng = np.random.default_rng(7)
    for n, kinds in [(0, 1), (1, 1), (2, 1), (300, 1), (300, 3), (3000, 40)]:
        ids = rng.integers(0, kinds, n).astype("i4")
        block = compress(ids, frequent=2)
        assert (decompress(block) == ids).all() and len(block.symbols) <= n
        for a, b in rng.integers(0, n + 1, (20, 2)):
            assert (decompress(block, min(a, b), max(a, b)) == ids[min(a, b):max(a, b)]).all()


def test_large_ids_stay_exact_beside_null(spark, scratch_dir):
    path, first = token_file("byte_bpe_50k.json"), (1 << 60) + 1
    rows = [(None if i == 3 else first + i, f"document {i}: password = 'made up {i}' " * (1 + 40 * (i == 5))) for i in range(9)]
    docs, ids = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1), {i for i, _ in rows}
    tokenizer = encoder(path).tokenizer
    want = {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r.ids for r in encoded(docs, path, piece=100).collect()} == want
    write_token_files(docs, path, f"{scratch_dir}/large-ids", block_ids=100)
    assert {r.doc_id for r in read_token_files(spark, f"{scratch_dir}/large-ids").collect()} == ids
    some = read_documents(spark, f"{scratch_dir}/large-ids", [first + 1, first + 5, 77]).collect()
    assert {r.doc_id: r.ids for r in some} == {i: [*want[i], 0] for i in (first + 1, first + 5)}
    places = packing.packed(docs, F.length("text"), F.lit(None).cast("string"), F.when(F.col("doc_id") > 0, F.col("doc_id")), capacity=500)
    assert {r.doc_id for r in places.collect()} == ids
    found = secrets.scan(docs, secrets.train(secrets.example_findings(spark)))
    assert {r.doc_id for r in found.collect()} == ids
