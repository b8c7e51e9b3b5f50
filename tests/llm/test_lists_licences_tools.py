"""Dated URL lists, licences by folder and linked tool calls on made-up rows."""

from __future__ import annotations

import json
import math
import random
from collections import Counter
from datetime import date, datetime

from pyspark.sql import functions as F

from clickpulse.llm.licences import file_licences, licence_texts, notices, scored
from clickpulse.llm.tool_calls import formatted
from clickpulse.llm.url_lists import judged_captures


def test_captures_follow_the_lists_of_their_day(spark):
    day = [date(2026, 1, max(n, 1)) for n in range(31)].__getitem__
    entries = spark.createDataFrame([
        ("spam", "bad.example", day(5), True), ("spam", "bad.example", day(10), False), ("spam", "bad.example", day(20), True),
        ("spam", "bad.example", day(20), False), ("adult", "http://ok.example/x/", day(1), True),
        ("adult", "ok.example/x", day(3), True), ("spam", None, day(1), True)], "list string, pattern string, day date, listed boolean")
    rows = [("http://a.BAD.example:80/p?q", 4, []), ("http://a.BAD.example:80/p?q", 5, ["spam"]), ("https://bad.example", 9, ["spam"]),
            ("bad.example/z", 10, []), ("bad.example/z", 21, []), ("notbad.example", 6, []), ("http://ok.example/x", 2, ["adult"]),
            ("http://ok.example/x/y/z#f", 30, ["adult"]), ("http://ok.example/xy", 2, []), ("http://u@sub.ok.example/x", 2, []),
            (None, 6, []), ("", 6, []), ("bad.example", None, [])]
    rows += rows[:2]
    captures = spark.createDataFrame([(u, d and datetime(2026, 1, d, 23, 59), str(want)) for u, d, want in rows],
                                     "url string, fetched timestamp, want string").withColumn("lists", F.lit(1))
    got = judged_captures(captures, entries).collect()
    assert len(got) == len(rows) and all(str(r.lists) == r.want for r in got)
    assert judged_captures(captures, entries.limit(0)).where("size(lists) > 0").isEmpty()


def test_licences_come_from_the_file_or_the_nearest_folder_above(spark):
    rows = [("/a/LICENSE", "Released under the MIT License.", "MIT", "licence file"), ("/a/b/c/x.py", "code", "Apache-2.0", "/a/b"),
            ("/a/b/licence.md", "Licensed under the Apache License, Version 2.0.", "Apache-2.0", "licence file"),
            ("/a/b/d/y.py", None, "Apache-2.0", "/a/b"), ("/ab/z.py", "", None, None), (None, "text", None, None),
            ("/a/own.py", "x\n Licensed under CC BY-NC 4.0.\ny", "CC-BY-NC-4.0", "notice"),
            ("/q/talk.txt", "He lost his driving licence and went home to think about it for a long while.", None, None)]
    rows += [rows[1]]
    files = spark.createDataFrame([(i, p, t) for i, (p, t, *_) in enumerate(rows)], "file_id int, path string, text string")
    got = {r.file_id: (r.licence, r.origin) for r in file_licences(files, notices(spark)).collect()}
    assert got == {i: want for i, (_, _, *w) in enumerate(rows) for want in [tuple(w)]}
    assert file_licences(files.limit(0), notices(spark)).count() == 0


def test_whole_licence_texts_with_other_names_and_years(spark):
    # Names and years are made up for this test.
    rows = []
    for name, text in licence_texts():
        body = text.replace("<year>", "2019").replace("<copyright holders>", "Ada Example").replace("<owner>", "Example Labs")
        body = body.replace("[yyyy]", "2021").replace("[name of copyright owner]", "B. Muster")
        rows += [(f"/{name}/LICENSE", f"Copyright (c) 2017-2023 The {name[:2]} Sample Authors\n\n{body}", name, "licence file"),
                 (f"/{name}/src/a.py", "x = 1", name, f"/{name}")]
    bsd = dict(licence_texts())["BSD-2-Clause"].replace("<year> <owner>", "2020 Ada Example")
    gnu = ("/* a.c: an example\n *\n * This program is free software; you can redistribute it and/or modify\n"
           " * it under the terms of the GNU General Public License as published by\n"
           " * the Free Software Foundation; either version 2 of the License, or\n"
           " * (at your option) any later version.\n */\nint a;\n")
    rows += [("/s/a.c", gnu, "GPL-2.0", "notice"), ("/s/b.c", "// " + bsd.replace("\n", "\n// ") + "\nint b;", "BSD-2-Clause", "notice"),
             ("/s/c.c", "// SPDX-License-Identifier: Apache-2.0\nint c;", "Apache-2.0", "notice"),
             ("/s/d.c", "/* SPDX-License-Identifier: GPL-2.0-or-later OR MIT */", "GPL-2.0 OR MIT", "notice"),
             ("/s/e.txt", "This work is licensed under the GNU General Public License, version 2.", "GPL-2.0", "notice"),
             ("/t/LICENSE", "All rights are reserved. Nobody may copy, change or distribute this software without permission. " * 9, None, None)]
    files = spark.createDataFrame([(p, p, t) for p, t, *_ in rows], "file_id string, path string, text string")
    got = {r.path: (r.licence, r.origin) for r in file_licences(files, notices(spark)).collect()}
    assert got == {p: (licence, origin) for p, _, licence, origin in rows}


def test_licences_of_unusual_files_and_folders(spark):
    # Files and names are made up for this test.
    texts = dict(licence_texts())
    over_network = ("If you change the program, your version must offer its source to all users who interact with it remotely "
                    "through a computer network, at no charge, from a network server. ") * 3
    header = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU Affero General "
              "Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n"
              "# (at your option) any later version.\nx = 1")
    rows = [("LICENSE", texts["MIT"], "MIT", "licence file"), ("src/x.py", "x", "MIT", "."), ("./y.py", "", "MIT", "."), ("/abs.py", "x", None, None),
            ("lib/COPYING", texts["GPL-3.0"], "GPL-3.0", "licence file"), ("lib/COPYING.LESSER", texts["LGPL-3.0"], "LGPL-3.0", "licence file"),
            ("lib/a/b.c", "int b;", "LGPL-3.0", "lib"), ("two/LICENSE-MIT", texts["MIT"], "MIT", "licence file"),
            ("two/LICENSE-APACHE-2.0.txt", texts["Apache-2.0"], "Apache-2.0", "licence file"), ("two/z.rs", None, "Apache-2.0 OR MIT", "two"),
            ("two/license.py", "def check(): pass", "Apache-2.0 OR MIT", "two"),
            ("net/COPYING", texts["AGPL-3.0"] + over_network, "AGPL-3.0", "licence file"), ("net/a.py", header, "AGPL-3.0", "notice"),
            ("a.txt", "Licensed under the EUPL License.", "unknown", "notice"), ("b.txt", "Released under CC0 1.0 Universal.", "CC0-1.0", "notice"),
            ("c.txt", "Released under the Sample License.", "unknown", "notice"), ("d.txt", "Licensed under the MIT License.", "MIT", "notice"),
            ("e.txt", "Licensed under the terms found in the LICENSE file.", "MIT", "."),
            ("f.txt", "She was released under the watch of two friends.", "MIT", ".")]
    files = spark.createDataFrame([(p, p, t) for p, t, *_ in rows], "file_id string, path string, text string")
    got = {r.path: (r.licence, r.origin) for r in file_licences(files, notices(spark)).collect()}
    assert got == {p: (licence, origin) for p, _, licence, origin in rows}


def test_scores_equal_a_plain_model(spark):
    words = "apache licence mit free software 2.0 use copy public under terms".split()
    rng = random.Random(3)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(60)] * 2
    known = [("A", "apache licence 2.0 terms", "apache", False), ("B", "free software under mit", "", False),
             ("C", "public use under apache terms", "public apache", True)]
    df = Counter(w for t in texts for w in set(t.split()))

    def vector(text):
        return {w: n * (math.log((len(texts) + 1) / (df[w] + 1)) + 1) for w, n in Counter(text.split()).items()}

    want = {}
    for text in texts:
        x = vector(text)
        for licence, notice, names, whole in known:
            y = vector(notice)
            score = sum(v * y.get(w, 0) for w, v in x.items()) / math.hypot(*x.values()) / math.hypot(*y.values())
            if set(names.split()) <= set(x) and score >= (0.75 if whole else 0.5) and score > want.get(text, (0,))[0] + 1e-12:
                want[text] = score, licence
    rows = spark.createDataFrame([(t, t) for t in texts], "key string, text string")
    got = scored(rows, spark.createDataFrame(known, "licence string, notice string, names string, whole boolean"), 0.5).collect()
    assert len(want) > 5 and {r.key: r.licence for r in got} == {t: licence for t, (_, licence) in want.items()}
    assert all(math.isclose(r.score, want[r.key][0]) for r in got)


def test_results_follow_their_calls(spark):
    # Calls, arguments and answers are made up for this test.
    chat = [(1, 0, "user", "hi", None, None, None, None), (1, 3, "call", None, "b", "find", '{"q": "x", "n": 2}', "a"),
            (1, 2, "result", "early", "b", None, None, None), (1, 5, "result", "late", "a", None, None, None),
            (1, 4, "call", None, "a", "find", '{"n":1.5,"z":0}', None), (1, 6, "call", None, "c", "gone", "{}", "d"),
            (1, 7, "call", None, "d", "find", "not json", "c"), (1, 8, "result", "?", "none", None, None, None),
            (2, 0, "call", None, "a", "find", '{"q":"é"}', "b"), (2, 1, "call", None, "a", "find", '{"q":"1"}', None),
            (None, None, None, None, None, None, None, None)]
    messages = spark.createDataFrame(chat, "conv_id long, turn long, role string, text string, call_id string, tool string, "
                                           "arguments string, after string")
    tools = spark.createDataFrame([("find", "q", "string", True), ("find", "n", "integer", False)],
                                  "tool string, parameter string, type string, required boolean")
    got = formatted(messages, tools).collect()
    assert len(got) == len(chat)
    first = sorted((r for r in got if r.conv_id == 1), key=lambda r: tuple(r.place))
    order = [(json.loads(r.json)["role"], json.loads(r.json).get("call_id")) for r in first]
    assert order.index(("call", "a")) < order.index(("result", "a")) < order.index(("call", "b")) < order.index(("result", "b"))
    status = {(r.conv_id, r.turn): (r.status, r.faults) for r in got}
    assert status[1, 3] == ("ok", []) and status[1, 8] == ("no call", []) and status[2, 0] == ("no result", [])
    assert status[1, 4] == ("invalid", ["missing q", "unknown z", "wrong type of n"]) and status[2, 1][0] == "repeated"
    assert status[1, 6] == ("cyclic", ["unknown tool"]) and status[1, 7] == ("cyclic", ["arguments are not a JSON object"])
    assert next(r.json for r in got if (r.conv_id, r.turn) == (1, 3)) == (
        '{"arguments":{"n":2,"q":"x"},"call_id":"b","role":"call","tool":"find"}')
    assert formatted(messages.limit(0), tools).count() == 0
