"""Licences of files: TF-IDF similarity to known notices and whole texts, else the nearest licence file above.

Only DataFrame functions are used.  A notice that many files share is scored once.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.llm.storage import stored

_GNU_HEADER = (
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU {0} as published by "
    "the Free Software Foundation; either version {1} of the License, or (at your option) any later version. "
    "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} for more details. "
    "You should have received a copy of the GNU {0} along with this program. If not, see <https://www.gnu.org/licenses/>.")
_GNU = (("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
        ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
        ("AGPL-3.0", "Affero General Public License", "3"))
#: Usual short notices of public licences; a licence may have several.  The last entry holds the words that name the
#: licence: a text without them all is about another one, however similar the rest of the sentence is.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0.", "apache 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004. Terms and conditions for use, reproduction, and distribution.", "apache 2.0"),
    ("BSD-2-Clause", "Released under the BSD 2-Clause License.", "bsd 2-clause"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License.", "bsd 3-clause"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted.", "redistribution"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0.", "cc by 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0.", "cc by-nc 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0.", "cc by-sa 4.0"),
    ("CC0-1.0", "Released under CC0 1.0 Universal.", "cc0"),
    ("GFDL-1.3", "Licensed under the GNU Free Documentation License, Version 1.3.", "free documentation 1.3"),
    ("GPL-2.0", "GNU General Public License, Version 2, June 1991.", "general public 2"),
    ("GPL-3.0", "GNU General Public License, Version 3, 29 June 2007.", "general public 3"),
    ("ISC", "Released under the ISC License.", "isc"),
    ("MIT", "Released under the MIT License.", "mit"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.", "permission granted"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "mozilla public 2.0"),
    ("NCSA", "Released under the University of Illinois/NCSA Open Source License.", "ncsa"),
    ("OFL-1.1", "Licensed under the SIL Open Font License, Version 1.1.", "font 1.1"),
    *((licence, text.format(name, version), f"{name.removesuffix(' License').lower()} {version}")
      for licence, name, version in _GNU
      for text in ("This work is licensed under the GNU {0}, version {1}.", _GNU_HEADER)),
)
#: Whole licence texts, one file for each licence.
TEXTS = Path(__file__).with_name("licence_texts")
#: Legal texts share much of their wording, so whole texts need a higher score than notices: names and years leave the
#: same licence above it, and other licences stay below.
LEAST_WHOLE = 0.75
LICENCE_FILE = r"(?i)(^|/)([\w.]+-)?(licen[cs]e|copying|notice)(\.lesser|\.lib|[-_][\w-]+(\.\d+)*)?(\.(txt|md|rst))?$"
NOTICE_LINE = r"(?i)licen[cs]e|copyright|SPDX|permission is hereby granted|redistribution and use|(released|distributed|published|available) under"
#: A line of code: it has text and does not start with the mark of a comment.
CODE_LINE = r"^\s*[^\s#/*;%<!-]"
#: A sentence that puts the text under some licence of its own, known or not, and words that point to a file instead.
GRANT = (r"\b(?i:licen[cs]ed)\s+under\s+(?i:(?:an?|the)\s+)?(?i:terms\s+of\s+(?:the\s+)?)?[\"'(]?\p{Lu}"
         r"|\b(?i:released|distributed|published|available)\s+under\s+[^.\n]*?\p{Lu}[^.\n]*?(?:(?i:licen[cs]e\b)|\d)")
ELSEWHERE = r"(?i)licen[cs]e[- ]+file|\b(in|see|under)\s+(the\s+)?(file\s+)?[\"'`(]?(licen[cs]e|copying)(\.(txt|md|rst))?[\"'`)]?\s+(in|at|for|file)\b"
UNKNOWN = "unknown"
_SPDX_ID = r"\(*[A-Za-z0-9](?:[A-Za-z0-9.-]*[A-Za-z0-9])?\+?\)*"
SPDX = rf"SPDX-License-Identifier:\s*({_SPDX_ID}(?: +(?:AND|OR|WITH) +{_SPDX_ID})*)"


def licence_texts() -> list[tuple[str, str]]:
    """Names and whole texts of the known licences.

    The Affero licence is the general one but for its name and a section on use
    over a network, so the text to compare with is made by exchanging the names.
    """
    texts = {path.stem: path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    texts["AGPL-3.0"] = re.sub(r"(?i)(GNU\s+)(Affero\s+)?(?=General\s+Public)",
                               lambda m: m[1] + ("" if m[2] else "Affero "), texts["GPL-3.0"])
    return sorted(texts.items())


def notices(spark: SparkSession) -> DataFrame:
    """The notices and whole texts to compare with: ``licence, notice, names, whole``."""
    rows = [(*notice, False) for notice in NOTICES] + [(name, text, "", True) for name, text in licence_texts()]
    return spark.createDataFrame(rows, "licence string, notice string, names string, whole boolean")


def _terms(text: str) -> Column:
    return F.explode(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}][\p{L}\p{N}.-]*(?<![.-])"), F.lit(0)))


def scored(texts: DataFrame, known: DataFrame, least: float) -> DataFrame:
    """The most similar licence of each text: ``key, licence, score``, for scores of at least ``least``.

    ``texts`` has ``key`` and ``text``; equal texts have equal keys.  The weight of a
    term falls with the number of texts that have it, copies included.  A notice
    counts only where the text has all words of its ``names``; whole licence texts
    need a score of ``LEAST_WHOLE``.  Ties go to the first name.
    """
    total = texts.count()
    distinct = texts.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    counts = stored(distinct.select("key", "copies", _terms("text").alias("term")).groupBy("key", "copies", "term").agg(
        F.count("*").alias("n")), "licence-terms")
    names = F.filter(F.split("names", " "), lambda x: x != "")
    notice = ["licence", "notice", "needed", "n_names"]
    usual = known.select("licence", F.xxhash64("notice").alias("notice"), F.when(F.col("whole"), max(least, LEAST_WHOLE)).otherwise(
        F.lit(least)).alias("needed"), F.size(names).alias("n_names"), names.alias("names"), _terms("notice").alias("term")).groupBy(
        *notice, "term", F.array_contains("names", F.col("term")).cast("int").alias("naming")).agg(F.count("*").alias("n"))
    found_in = counts.groupBy("term").agg(F.sum("copies").alias("df"))
    weight = F.log((total + 1) / (F.coalesce("df", F.lit(0)) + 1)) + 1
    rows = counts.join(found_in, "term").select("key", "term", (F.col("n") * weight).alias("w"))
    usual = stored(usual.join(found_in, "term", "left").select(
        *notice, "term", "naming", (F.col("n") * weight).alias("v")), "notices")
    size = rows.groupBy("key").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("size"))
    usual_size = usual.groupBy(*notice).agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("usual_size"))
    dots = rows.join(F.broadcast(usual), "term").groupBy("key", *notice).agg(
        F.sum(F.col("w") * F.col("v")).alias("dot"), F.sum("naming").alias("named"))
    score = F.col("dot") / (F.col("size") * F.col("usual_size"))
    best = (dots.join(size, "key").join(F.broadcast(usual_size), notice).where((score >= F.col("needed")) & (F.col("named") == F.col("n_names")))
            .groupBy("key").agg(F.min(F.struct((-score).alias("less"), "licence")).alias("best")))
    return best.select("key", "best.licence", (-F.col("best.less")).alias("score"))


def _pieces(text: str, whole: Column) -> Column:
    """What to compare of a file, as ``rank, text``: lower ranks say more about the licence.

    Licence files are compared whole.  Of others, the comment at the top comes
    first, then paragraphs, then single lines, as far as they mention a licence.
    """
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: x.rlike(CODE_LINE)), True)
    top = F.array_join(F.when(code > 0, F.slice(lines, 1, (code - 1).cast("int"))).otherwise(lines), "\n")
    paragraphs = F.filter(F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), lambda x: x.contains("\n"))

    def ranked(rank: int, texts: Column) -> Column:
        return F.transform(F.filter(texts, lambda x: x.rlike(NOTICE_LINE)),
                           lambda x: F.struct(F.lit(rank).alias("rank"), F.trim(x).alias("text")))

    # Most texts never mention a licence; one look at them is enough.
    return F.when(whole, F.array(F.struct(F.lit(0).alias("rank"), F.col(text).alias("text")))).when(
        F.col(text).rlike(NOTICE_LINE),
        F.array_distinct(F.concat(ranked(0, F.array(top)), ranked(1, paragraphs), ranked(2, lines)))).otherwise(F.array())


def _folders_above(folder: str) -> Column:
    """A folder and all above it, each with its closing slash; the top is ``/``, or empty for relative paths."""
    parts = F.split(folder, "/")
    return F.transform(F.sequence(F.col(folder).startswith("/").cast("int"), F.size(parts) - 1),
                       lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.when(n > 0, "/").otherwise("")))


def _licence_of_folder(own: DataFrame) -> DataFrame:
    """One licence for each folder from its licence files: ``above, found``.

    Several licences leave the choice and are joined by ``OR``.  The lesser GNU
    licence adds to the general one, whose text lies beside it, and so stands alone.
    """
    each = own.groupBy(F.col("folder").alias("above"), "licence").agg(F.max("score").alias("score"))
    named = each.groupBy("above").agg(F.sort_array(F.collect_list("licence")).alias("all"), F.min("score").alias("score"))
    lesser = F.exists("all", lambda x: x.startswith("LGPL"))
    known = F.filter("all", lambda x: ~(lesser & x.startswith("GPL")) & ((x != UNKNOWN) | (F.size("all") == 1)))
    return named.select("above", F.struct(F.array_join(known, " OR ").alias("licence"), "score").alias("found"))


def file_licences(files: DataFrame, known: DataFrame, file_id: str = "file_id", path: str = "path",
                  text: str = "text", least: float = 0.6) -> DataFrame:
    """The licence of every file: ``file_id, path, licence, score, origin``.

    ``origin`` is ``notice`` for a notice in the file itself, ``licence file`` for a file
    that is one, and else the folder whose licence files apply, the nearest above
    (``.`` for the top of relative paths).  An SPDX line names the licence, with a
    score of 1; ``-only`` and ``-or-later`` are left out of its name.  Otherwise the
    comment at the top counts before a paragraph and that before a line, and among
    equals the most similar.  A text put under a licence that is not known has the
    licence ``unknown`` without a score, and not that of its folder.  Null or empty
    texts have no notice; a null path inherits nothing.  Without a licence the last
    three are null.  Repeated rows get one row each.
    """
    whole = F.coalesce(F.col(path).rlike(LICENCE_FILE), F.lit(False))
    named = F.regexp_replace(F.regexp_extract(text, SPDX, 1), r"(-only|-or-later|(?<=\d)\+)(?![\w.-])", "")
    rows = stored(files.select(
        F.col(file_id).alias("file_id"), F.col(path).alias("path"),
        F.regexp_extract(F.regexp_replace(path, r"^(\./+)+", ""), "^(.*/)?[^/]*$", 1).alias("folder"),
        whole.alias("whole"), F.when(named != "", named).alias("named"), _pieces(text, whole).alias("pieces"),
        F.monotonically_increasing_id().alias("row")), "licences")
    parts = rows.where("named is null").select("row", F.explode("pieces").alias("piece")).select(
        "row", "piece.rank", "piece.text", F.xxhash64("piece.text").alias("key")).where("text <> ''")
    best = parts.drop("text").join(scored(parts.select("key", "text"), known, least), "key").groupBy("row").agg(
        F.min(F.struct("rank", (-F.col("score")).alias("less"), "licence")).alias("best"))
    granted = F.exists("pieces", lambda x: x["text"].rlike(GRANT)) & ~F.exists("pieces", lambda x: x["text"].rlike(ELSEWHERE))
    # Only files that mention a licence can have one of their own.
    own = rows.where("named is not null or size(pieces) > 0").join(best, "row", "left").select(
        "row", "folder", "whole", F.coalesce("named", "best.licence", F.when(granted, UNKNOWN)).alias("licence"),
        F.when(F.col("named").isNotNull(), 1.0).otherwise(-F.col("best.less")).alias("score")).where("licence is not null")
    own = stored(own, "licences-own")
    nearest = (rows.where("path is not null").select("folder").distinct()
               .select("folder", F.explode(_folders_above("folder")).alias("above"))
               .join(_licence_of_folder(own.where("whole")), "above")
               .groupBy("folder").agg(F.max_by(F.struct("above", "found"), F.length("above")).alias("up")))
    mine, above = F.col("licence").isNotNull(), F.col("up.above")
    return rows.drop("whole").join(own.drop("folder"), "row", "left").join(nearest, "folder", "left").select(
        "file_id", "path", F.coalesce("licence", "up.found.licence").alias("licence"),
        F.when(mine, F.col("score")).otherwise(F.col("up.found.score")).alias("score"),
        F.when(mine & F.col("whole"), "licence file").when(mine, "notice").when(above == "", ".").when(above == "/", "/")
        .otherwise(F.rtrim(above, F.lit("/"))).alias("origin"))
