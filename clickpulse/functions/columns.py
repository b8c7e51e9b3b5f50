"""Column expressions shared by the operators.

All times are epoch milliseconds in ``bigint`` columns.  Window arithmetic
stays in integers so bounds are exact and the expressions stay inside
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(ts: ColumnOrName, size_ms: int, offset_ms: int = 0) -> Column:
    """Start of the tumbling window ``[k*size + offset, (k+1)*size + offset)`` holding ``ts``.

    ``pmod`` keeps negative times in the right window.
    """
    t = col(ts)
    return t - F.pmod(t - F.lit(offset_ms), F.lit(size_ms))


def hop_starts(ts: ColumnOrName, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of every sliding window ``[k*slide, k*slide + size)`` holding ``ts``."""
    t = col(ts)
    last = t - F.pmod(t, F.lit(slide_ms))
    count = (size_ms + slide_ms - 1) // slide_ms
    # Windows starting at last, last - slide, ... that still contain ts.
    starts = F.sequence(last - F.lit((count - 1) * slide_ms), last, F.lit(slide_ms))
    return F.filter(starts, lambda s: s + F.lit(size_ms) > t)


def cumulate_ends(ts: ColumnOrName, step_ms: int, max_ms: int) -> Column:
    """Ends of the cumulative windows of ``ts``'s base window that end after ``ts``."""
    t = col(ts)
    start = window_start(t, max_ms)
    first = start + F.lit(step_ms) * (F.floor((t - start) / F.lit(step_ms)) + F.lit(1))
    return F.sequence(first.cast("bigint"), start + F.lit(max_ms), F.lit(step_ms))


def text_or_null(c: ColumnOrName) -> Column:
    """A value as text, with null written as the word ``null``."""
    return F.coalesce(col(c).cast("string"), F.lit("null"))


def url_ts_text(url: ColumnOrName = "url", ts: ColumnOrName = "ts") -> Column:
    """``"<url>, <ts>"`` with nulls written as ``null``."""
    return F.concat(text_or_null(url), F.lit(", "), text_or_null(ts))


def render_click(uname: ColumnOrName = "uname", url: ColumnOrName = "url",
                 ts: ColumnOrName = "ts") -> Column:
    """The click's text record: ``ClickEvent{user='..', url='..', ts=..}``."""
    return F.concat(F.lit("ClickEvent{user='"), text_or_null(uname), F.lit("', url='"),
                    text_or_null(url), F.lit("', ts="), text_or_null(ts), F.lit("}"))


def exact_sum(c: ColumnOrName) -> Column:
    """Sum as ``decimal(38,0)`` so millions of epoch values never overflow."""
    return F.sum(col(c).cast("decimal(38,0)"))


def truncated_div(num: Column, den: Column) -> Column:
    """Integer quotient truncated toward zero, as ``bigint``."""
    return F.call_function("div", num, den)


def int_mean(c: ColumnOrName) -> Column:
    """Truncated integer mean of a ``bigint`` column, computed exactly (aggregate)."""
    return truncated_div(exact_sum(c), F.count(col(c)).cast("decimal(38,0)"))


def csv_field(c: ColumnOrName) -> Column:
    """One CSV field: wrapped in double quotes, quotes doubled, when it holds a comma or quote."""
    v = col(c).cast("string")
    needs = v.contains(",") | v.contains('"')
    return F.when(needs, F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))) \
        .otherwise(v)


def csv_line(*cols: ColumnOrName) -> Column:
    """Fields joined as one CSV line (null fields become empty)."""
    return F.concat_ws(",", *[F.coalesce(csv_field(c), F.lit("")) for c in cols])
