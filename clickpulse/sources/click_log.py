"""Parsing raw click text (``uname, url, ts``) from logs and message values.

A line is good when, after removing one trailing carriage return, it splits
on ``,`` into exactly three fields and the trimmed third field is an
optionally signed decimal integer that fits ``bigint``.  Trimming removes
spaces only, so tabs and other whitespace stay part of a field.  Parsing
is a set of column expressions, so it runs inside whole-stage code
generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import ColumnOrName, col

_INTEGER = r"^[+-]?[0-9]+\z"  # $ would also match before a last line break
_RETURN = r"\r\z"


def _fields(text: ColumnOrName) -> Column:
    body = F.regexp_replace(col(text), _RETURN, "")
    return F.split(body, ",", -1)


def parse_click_text(text: ColumnOrName, trim_names: bool = True) -> Column:
    """Struct ``ok, uname, url, ts, reason`` for one line of click text.

    With ``trim_names=False`` the user and URL keep their surrounding
    spaces (the CSV-table reading), while the time is still trimmed.
    ``reason`` names why a line is bad and is null for a good one.
    """
    parts = _fields(text)
    n = F.size(parts)
    raw_ts = F.trim(F.element_at(parts, 3))
    ts_ok = raw_ts.rlike(_INTEGER) & raw_ts.try_cast("bigint").isNotNull()
    reason = F.when(col(text).isNull(), F.lit("missing_value")) \
        .when(n != 3, F.lit("field_count")) \
        .when(~ts_ok, F.lit("bad_ts"))
    ok = reason.isNull()
    name = F.element_at(parts, 1)
    url = F.element_at(parts, 2)
    if trim_names:
        name, url = F.trim(name), F.trim(url)
    return F.struct(ok.alias("ok"),
                    F.when(ok, name).alias("uname"),
                    F.when(ok, url).alias("url"),
                    F.when(ok, raw_ts.try_cast("bigint")).alias("ts"),
                    reason.alias("reason"))


def parse_click_log(lines: DataFrame, text: str = "line", keep: tuple[str, ...] = ("line_id", "file_name"),
                    trim_names: bool = True) -> DataFrame:
    """One row per line: the ``keep`` columns, ``ok``, ``uname``, ``url``, ``ts``, ``reason``."""
    parsed = lines.select(*keep, F.col(text), parse_click_text(text, trim_names).alias("_p"))
    return parsed.select(*keep, text, "_p.ok", "_p.uname", "_p.url", "_p.ts", "_p.reason")


def decode_utf8(value: ColumnOrName) -> Column:
    """Binary message value as text, or null when it is null or not valid UTF-8."""
    text = col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


#: The CSV reading of the click log: three text fields, as written.
CLICK_CSV_SCHEMA = "uname string, url string, ts_text string, _extra string"


def read_click_csv(spark: SparkSession, path: str) -> DataFrame:
    """Headerless click CSV files as a typed table ``uname, url, ts``.

    User and URL keep their surrounding spaces (the CSV reading), the time
    is trimmed and cast; rows without exactly three fields or with a bad
    time are dropped.  Strings are read first and cast afterwards, because
    a reader that casts ``" 2000"`` itself yields null.
    """
    raw = (spark.read.schema(CLICK_CSV_SCHEMA)
           .option("header", "false")
           .option("ignoreLeadingWhiteSpace", "false")
           .option("ignoreTrailingWhiteSpace", "false")
           .option("mode", "PERMISSIVE")
           .csv(path))
    ts_text = F.trim(F.regexp_replace("ts_text", _RETURN, ""))
    ok = F.col("_extra").isNull() & F.col("ts_text").isNotNull() & ts_text.rlike(_INTEGER) \
        & ts_text.try_cast("bigint").isNotNull()
    return raw.where(ok).select("uname", "url", ts_text.try_cast("bigint").alias("ts"))
