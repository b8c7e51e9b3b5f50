"""Credentials in text: pattern candidates, judged by a random forest.

Candidates are long runs of the characters of keys, and whatever is assigned to
the name of a credential or stands as the password in a URL.  A pattern alone also finds commit hashes, identifiers, host names and card
numbers.  The forest learns from labelled findings which candidates are real
credentials, by the shape of the candidate, its path and the words around it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from itertools import chain

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.sources.tables import read_table

#: Runs of characters that credentials are made of, with the padding at their end.  A candidate also has a digit.
RUN = re.compile(r"(?<![A-Za-z0-9+/_.@-])[A-Za-z0-9+/_.@-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=.@-]))?+")
#: What credentials are called in English, German, French and Spanish.
_CREDENTIAL = (
    r"token|secret|passw(?:or)?d|passphrase|(?<![a-z])pass(?![a-z])|pwd|(?:api|access|private).?key|auth(?!or(?!i))|credential|"
    r"passwort|kennwort|geheimnis|(?:api|zugangs|zugriffs)[ _-]?schl(?:ü|ue)ssel|"
    r"mot[ _-]?de[ _-]?passe|jeton|cl(?:é|e)[ _-](?:api|priv(?:é|e)e|secr(?:è|e)te|d['’]acc(?:è|e)s)|"
    r"contrase(?:ñ|n)a|(?<![a-z])clave(?![a-z])")
#: Such a word anywhere in a name, and the sign that assigns.  A name is read once from its start, however long it is.
_NAME = (rf"(?<![\w.-])(?>[\w.-]*?(?:{_CREDENTIAL}))[\w.-]*+[\"'`\]]{{0,2}}"
         r"[ \t\xa0\u202f]*(?::=|=>|==?|:)[ \t\xa0\u202f]*")
_SCHEME = r"(?:(?:bearer|basic|token)[ \t]+)?"
#: What is assigned to the name of a credential: all of a quoted text, else all up to white space.
NAMED = re.compile(rf"""(?i){_NAME}{_SCHEME}(?:"((?:[^"\\\n]|\\.)+)"|'((?:[^'\\\n]|\\.)+)'|`([^`\n]+)`|([^\s"'`]\S*))""")
#: The start of a line that assigns something; others hold no such value.
ASSIGNING_LINE = re.compile(r"(?m)^[^\n:=]*+[:=]")
#: The end of a text in front of such a value.
NAME_BEFORE = re.compile(rf"(?i){_NAME}{_SCHEME}[\"'`]?$")
IN_QUERY = re.compile(r"[?&][\w.-]*$")
URL_PASSWORD = re.compile(r"://[^\s/:@\"'<>]*:([^\s/@\"'<>]+)@")
#: How much text on each side counts as the neighbourhood of a candidate.
NEAR = 40
CREDENTIAL_WORDS = re.compile(rf"(?i){_CREDENTIAL}|bearer|://[^\s/:@]*:$")
HARMLESS_WORDS = re.compile(
    r"(?i)commit|revision|checksum|digest|sha-?\d*|md5|hash|uuid|guid|version|order|invoice|card|phone|serial|build")
ASSIGNED = re.compile(r"[=:]\s*[\"'`]?$")
TEST_PATH = re.compile(r"(?i)test|example|sample|fixture|mock|demo|\.lock$|\.sum$|\.svg$")
#: Parts of names that people write and generators of credentials do not.
DICTIONARY = re.compile(
    r"(?i)example|sample|test|user|name|mail|http|www|com|net|org|file|path|data|value|config|index|page|image|"
    r"src|main|default|service|server|client|local|host|port|the|and|ing|tion|version|change|your|here|key|token")
#: Values that stand for something else: placeholders, calls, variables and types.
CODE = re.compile(r"(?i)^[$<{%*]|\w[(\[]|^(?:null|none|nil|true|false|str|string|undefined)\W*$|^(?:self|this|os|config|env|process)\.")
#: What one step between neighbouring characters can be.
STEPS = ("aa", "aA", "Aa", "AA", "a0", "0a", "00", "other")
FEATURES = ("length", *(f"step_{s}" for s in STEPS), "dictionary", "test_path", "credential_word", "harmless_word",
            "assigned", "named", "quoted", "code")


def features(candidate: str, before: str, after: str, path: str) -> list[float]:
    """The forest's inputs for one candidate, in the order of ``FEATURES``."""
    kinds = ["a" if c.islower() else "A" if c.isupper() else "0" if c.isdigit() else "-" for c in candidate]
    steps = [a + b if "-" not in (a, b) else "other" for a, b in zip(kinds, kinds[1:])]
    steps = [{"A0": "a0", "0A": "0a"}.get(s, s) for s in steps]
    return [float(len(candidate)), *(steps.count(s) / max(1, len(steps)) for s in STEPS),
            sum(len(m[0]) for m in DICTIONARY.finditer(candidate)) / len(candidate),
            float(bool(TEST_PATH.search(path))), float(bool(CREDENTIAL_WORDS.search(before))),
            float(bool(HARMLESS_WORDS.search(f"{before} {after}"))), float(bool(ASSIGNED.search(before))),
            float(bool(NAME_BEFORE.search(before))), float(before[-1:] in ('"', "'", "`")), float(bool(CODE.search(candidate)))]


def example_findings(spark: SparkSession, n: int = 4000, seed: int = 7) -> DataFrame:
    """``n`` labelled findings to train on where no reviewed ones exist: ``features, label``.

    All are made up at random: keys and passwords in assignments, headers and URLs on
    one side, hashes, identifiers, numbers, addresses, words and code in their usual
    places on the other.
    """
    rng = random.Random(seed)
    hexa, alnum = "0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    foreign = ("Passwort", "Kennwort", "mot de passe", "jeton", "contraseña", "clave")
    syllables = "an er the in on st re en ti le la de ou ment que tion ing ble".split()

    def draw(chars: str, k: int) -> str:
        return "".join(rng.choices(chars, k=k))

    def words(k: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(k))

    rows = []
    for i in range(n):
        label, before, path = i % 2, words(6), rng.choice(["src3", "app/main.py", "docs/guide.md", "deploy/env"])
        if label and rng.random() < 0.4:
            value = rng.choice([draw(alnum + "!#$%&*?+-_", rng.randint(6, 16)) + draw("0123456789!#?", 1),
                                words(1).title() + draw("0123456789!#?", rng.randint(1, 4)),
                                words(1) + draw("0123456789!#?", rng.randint(1, 4)) + draw(alnum + "!#", rng.randint(0, 4))])
            before += " " + rng.choice([*(name + sign for name in ("password", "DB_PASSWORD", "secret", "pwd", "API_TOKEN", "db_pass", *foreign)
                                          for sign in (' = "', "=", ": ", " : ", '": "', "='")), "postgres://user:", "https://admin:"])
        elif label:
            value = rng.choice([draw(hexa, rng.choice([32, 40, 64])), draw(alnum, rng.randint(20, 64)),
                                "AKIA" + draw(alnum[:26] + alnum[52:], 16), draw(alnum + "+/", 43) + "="])
            name = rng.choice(["token", "secret", "api_key", "password", "auth_token", "access_key", "Bearer", "pwd", "API_TOKEN"])
            before += " " + name + (" " if name == "Bearer" else rng.choice([' = "', "=", ": ", ' : "', "='"]))
        elif rng.random() < 0.4:
            name = rng.choice(["password", "token", "tokens", "secret", "auth", "DB_PASSWORD", "api_key", *foreign])
            value, sign = rng.choice([
                (words(1) + rng.choice(["", ".", ","]), rng.choice([": ", " = ", "="])), (draw("0123456789", rng.randint(1, 4)), ": "),
                (rng.choice(["None", "null", "str", "string", "true", "self." + words(1), "os.environ[", "getpass()", words(1) + "("]),
                 rng.choice([": ", " = ", "="])),
                (rng.choice(["<secret>", "${" + words(1) + "}", "$" + words(1).upper(), "{{ " + words(1) + " }}", "********"]),
                 rng.choice([": ", " = ", "=", ' = "', '": "']))])
            before += f" {name}{sign}"
        else:
            value, name = rng.choice([
                (draw(hexa, 40), "commit "), (draw(hexa, rng.choice([32, 64])), "checksum: "),
                ("-".join(draw(hexa, k) for k in (8, 4, 4, 4, 12)), rng.choice(["uuid = ", "id: ", " "])),
                (draw("0123456789", rng.randint(16, 20)), rng.choice([" ", "card ", "order: "])),
                (words(1) + draw("0123456789", 2) + "@mail" + draw("0123456789", 1) + ".example.com", " "),
                ("www." + words(2).replace(" ", "-") + draw("0123456789", 3) + ".example.org", "see "),
                ("_".join(words(4).split()) + "_" + draw("0123456789", 2), rng.choice([" ", "name = ", "token "])),
            ])
            before += " " + name
            path = rng.choice([path, "tests/fixture.json", "package.lock"])
        rows.append((features(value, before[-NEAR:], '" ' + words(2), path), float(label)))
    return spark.createDataFrame(rows, "features array<double>, label double")


def train(findings: DataFrame, trees: int = 40, depth: int = 8, seed: int = 7) -> RandomForestClassificationModel:
    """A forest fitted to labelled findings (``features, label``); label 1 is a real credential."""
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(findings.select(array_to_vector("features").alias("features"), "label"))


def spans(text: str) -> list[tuple[int, int, int]]:
    """Start and end of every candidate in a text, in order, and where its name starts.

    A candidate without a name in front starts there itself; a candidate may hold another.
    """
    named = {m.start(1): m.end(1) for m in URL_PASSWORD.finditer(text)}
    names = []
    lines = ((m.start(), text.find("\n", m.end())) for m in ASSIGNING_LINE.finditer(text))
    for m in chain.from_iterable(NAMED.finditer(text, at, end if end >= 0 else len(text)) for at, end in lines):
        start, end = m.span(m.lastindex)
        if m.lastindex == 4 and IN_QUERY.search(text, max(0, m.start() - NEAR), m.start()):
            end = min([end, *(at for at in (text.find(c, start, end) for c in "&#") if at >= 0)])
        if end > start:
            named.setdefault(start, end)
            names.append((m.start(), start))
    found, values, name, value = set(named.items()), sorted(named.items()), 0, 0
    for m in RUN.finditer(text):
        start, end = m.span()
        while name < len(names) and names[name][1] <= start:
            name += 1
        while value < len(values) and values[value][1] <= start:
            value += 1
        is_name = name < len(names) and names[name][0] < end <= names[name][1]
        crosses = value < len(values) and values[value][0] <= start and (values[value][0] == start or end > values[value][1])
        if not is_name and not crosses and any(c.isdigit() for c in m[0]):
            found.add((start, end))
    since = {value: name for name, value in names}
    return [(start, end, since.get(start, start)) for start, end in sorted(found)]


def _candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [(doc_id, key, start, end - start, features(
            text[start:end], text[max(0, min(start - NEAR, since)):start], text[end:end + NEAR], path or ""))
                for doc_id, key, text, path in batch.itertuples(index=False, name=None) if text
                for start, end, since in spans(text)]
        yield pd.DataFrame(rows, columns=["doc_id", "key", "start", "length", "features"])


def _row_key(doc_id: str, text: str) -> Column:
    """Tells rows apart by id and text, so that repeated ids do not mix."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def scan(docs: DataFrame, model: RandomForestClassificationModel, doc_id: str = "doc_id", text: str = "text",
         path: str | None = None) -> DataFrame:
    """Every candidate with the forest's verdict: ``doc_id, key, start, length, score, secret``.

    ``key`` is ``xxhash64(id, text)``, which stays apart where ids repeat; ``start`` counts characters from 0; ``score``
    is the share of the vote for a credential and ``secret`` tells if it is above
    one half.  Null and empty texts have no candidates; texts are scanned whole.
    """
    where = F.lit("") if path is None else F.col(path).cast("string")
    # As text, large ids stay exact beside nulls in pandas.
    rows = docs.select(F.col(doc_id).cast("string").alias("doc_id"), _row_key(doc_id, text).alias("key"), F.col(text).alias("text"),
                       where.alias("path"))
    found = T.StructType([*rows.schema.fields[:2], *T.StructType.fromDDL(
        "start int, length int, features array<double>")])
    found = rows.mapInPandas(_candidates, found).withColumn("features", array_to_vector("features"))
    score = vector_to_array("probability")[1]
    return model.transform(found).select(
        F.col("doc_id").cast(docs.select(doc_id).schema[0].dataType).alias("doc_id"), "key", "start", "length", score.alias("score"), (score > 0.5).alias("secret"))


def redacted(docs: DataFrame, findings: DataFrame, doc_id: str = "doc_id", text: str = "text",
             mask: str = "<secret>") -> DataFrame:
    """``docs`` with every finding that is a secret replaced by ``mask``; all rows and columns stay."""
    spans = (findings.where("secret").select("key", F.struct("start", "length").alias("span")).distinct()
             .groupBy("key").agg(F.sort_array(F.collect_list("span")).alias("spans")))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, all_spans: pd.Series) -> pd.Series:
        def one(body: str | None, found: list | None) -> str | None:
            if body is None:
                return None
            at, parts = 0, []
            for span in found:
                if span["start"] >= at:
                    parts += [body[at:span["start"]], mask]
                at = max(at, span["start"] + span["length"])
            return "".join([*parts, body[at:]])

        return pd.Series([one(*x) for x in zip(texts, all_spans)], dtype=object)

    keyed = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                        _row_key(doc_id, text).alias("key")).join(spans, "key", "left")
    # Only texts with a secret travel to Python.
    changed = F.coalesce(cut(F.when(F.col("spans").isNotNull(), F.col("doc")[text]), "spans"), F.col("doc")[text])
    return keyed.select(*((changed if c == text else F.col("doc")[c]).alias(c) for c in docs.columns))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """All credential candidates in ``documents`` with their score and verdict."""
    docs = read_table(spark, data_dir, "documents")
    return scan(docs, train(example_findings(spark)), path="source").drop("key")
