"""The 32-bit polynomial string hash (``h = 31*h + unit``) as a Spark expression.

The hash folds over UTF-16 code units, so a character outside the basic
plane contributes its two surrogate units.  It is computed with higher-order
SQL functions, which keeps it inside the JVM: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions.columns import ColumnOrName, col

_MOD = 1 << 32

#: SQL body of the hash over a string parameter ``s``: the UTF-16 code units are
#: the four-digit groups of ``hex(encode(s, 'UTF-16BE'))``, split once.
HASH32_SQL = (
    "CASE WHEN s IS NULL THEN NULL WHEN s = '' THEN 0 ELSE CAST("
    "aggregate("
    "  transform(filter(split(regexp_replace(hex(encode(s, 'UTF-16BE')), '(.{4})', '$1,'), ','),"
    "                   x -> x != ''),"
    "            x -> CAST(conv(x, 16, 10) AS BIGINT)),"
    "  CAST(0 AS BIGINT),"
    f"  (h, u) -> pmod(h * 31 + u, {_MOD}),"
    f"  h -> IF(h >= {1 << 31}, h - {_MOD}, h)"
    ") AS INT) END"
)


def hash32(c: ColumnOrName) -> Column:
    """Signed 32-bit hash of a string column; null stays null, '' gives 0.

    Linear in the string length: the hex form is split into code units once.
    """
    groups = F.split(F.regexp_replace(F.hex(F.encode(col(c), "UTF-16BE")), "(.{4})", "$1,"), ",")
    units = F.transform(F.filter(groups, lambda x: x != ""), lambda x: F.conv(x, 16, 10).cast("bigint"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * 31 + u, F.lit(_MOD)),
                         lambda h: F.when(h >= F.lit(1 << 31), h - F.lit(_MOD)).otherwise(h))
    return F.when(col(c).isNull(), F.lit(None)).when(col(c) == "", F.lit(0)) \
        .otherwise(folded).cast("int")


def register_hash32(spark: SparkSession, name: str = "hash32") -> str:
    """Register the hash as a temporary SQL function ``name(s)`` for use in queries.

    Uses a SQL-bodied function, so the hash runs as ordinary JVM expressions.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) RETURNS INT RETURN {HASH32_SQL}")
    return name
