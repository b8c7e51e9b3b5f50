"""Reports over several feeds against SQL, and the lasting click table fed in portions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickpulse.plans import shop, shop_sql
from clickpulse.sources.tables import read_table
from compare import assert_same_rows, rows_of_duck, rows_of_spark
from conftest import duck_for

REPORTS = [
    (shop.clean_click_table, shop_sql.FIRST_DELIVERIES_SQL),
    (shop.revenue_by_last_page, shop_sql.REVENUE_PER_LAST_PAGE_SQL),
    (shop.product_funnel, shop_sql.PRODUCT_FUNNEL_SQL),
    (shop.suspicious_orders, shop_sql.ORDERS_AFTER_GUESSED_SIGN_IN_SQL),
    (shop.related_products, shop_sql.RELATED_PRODUCTS_SQL),
    (shop.daily_shop_report, shop_sql.DAILY_SHOP_REPORT_SQL),
]


def cents(rows):
    """Sums of money are added in another order; below a cent they may differ."""
    return [tuple(round(v, 2) if isinstance(v, float) else v for v in r) for r in rows]


@pytest.mark.parametrize("job, sql", REPORTS, ids=[j.__name__ for j, _ in REPORTS])
def test_report_matches_sql(spark, data_dir, job, sql):
    out = job(spark, data_dir)
    assert_same_rows(cents(rows_of_spark(out)), cents(rows_of_duck(duck_for(data_dir), sql, out.columns)), job.__name__)


def test_click_table_is_the_same_in_portions(spark, small_dir, scratch_dir):
    hits = read_table(spark, small_dir, "page_hits")
    middle = hits.agg(F.percentile_approx("ingest_time", 0.5)).first()[0]
    early, late = hits.where(F.col("ingest_time") <= middle), hits.where(F.col("ingest_time") > middle)
    folders = [f"{scratch_dir}/clicks-{i}" for i in range(4)]
    shop.extend_click_table(early, folders[0])
    shop.extend_click_table(early, folders[1], folders[0])
    shop.extend_click_table(late, folders[2], folders[1])
    shop.extend_click_table(hits, folders[3])
    clicks = [rows_of_spark(spark.read.parquet(f"{f}/clicks").select(*shop.CLICK)) for f in folders]
    assert_same_rows(clicks[1], clicks[0])
    assert_same_rows(clicks[2], clicks[3])
    unusable = [spark.read.parquet(f"{f}/unusable") for f in folders]
    assert unusable[2].count() == unusable[3].count() > 0 and unusable[3].where("reason = ''").isEmpty()


def test_related_products_do_not_join_sessions_with_themselves(spark, small_dir):
    plan = shop.related_products(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Join" in line and "session_start" in line]
