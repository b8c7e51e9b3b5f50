"""Sequence, order and join jobs against independent SQL; reconciliation against a plain model."""

from __future__ import annotations

import random
from collections import deque

import pytest

from clickpulse.operators.reconcile import reconcile as reconcile_frames
from clickpulse.plans import patterns as P
from clickpulse.plans import patterns_sql as S
from compare import assert_same_rows, rows_of_spark
from conftest import duck_for


def model_reconcile(pays, receipts, tol):
    """Plain-Python pairing in (ts, pay before receipt, id) order, per order."""
    out = []
    orders = {o for o, _, _ in pays} | {o for o, _, _, _, _ in receipts}
    for order in orders:
        rows = [(ts, 0, eid, None, None) for o, eid, ts in pays if o == order]
        rows += [(ts, 1, rid, amt, plat) for o, rid, ts, amt, plat in receipts if o == order]
        rows.sort(key=lambda r: (r[0], r[1], r[2]))
        waiting = {0: deque(), 1: deque()}
        for row in rows:
            ts, side = row[0], row[1]
            other = waiting[1 - side]
            partner = None
            while other:
                if other[0][0] >= ts - tol:
                    partner = other.popleft()
                    break
                stale = other.popleft()
                out.append(_unpaired(order, stale, tol))
            if partner is None:
                waiting[side].append(row)
            else:
                pay, rec = (row, partner) if side == 0 else (partner, row)
                out.append((order, "matched", pay[2], rec[2], pay[0], rec[0], rec[3], rec[4], None))
        for side in (0, 1):
            out.extend(_unpaired(order, r, tol) for r in waiting[side])
    return out


def _unpaired(order, row, tol):
    ts, side, rid, amt, plat = row
    if side == 0:
        return (order, "missing_right", rid, None, ts, None, None, None, ts + tol)
    return (order, "missing_left", None, rid, None, ts, amt, plat, ts + tol)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_reconcile_matches_model(spark, seed):
    # Orders, payments and receipts made up for the test, dense enough to repeat keys and times.
    rnd = random.Random(seed)
    pays, receipts = [], []
    for i in range(300):
        order = f"o{rnd.randint(1, 60)}"
        ts = rnd.choice([0, 10_000, 20_000]) + rnd.randint(0, 25) * 1000
        if rnd.random() < 0.5:
            pays.append((order, i, ts))
        else:
            receipts.append((order, 1000 + i, ts, float(rnd.randint(0, 5)), rnd.choice(["cardlink", None])))
    # A pay and a receipt exactly one tolerance apart, on both sides of the boundary.
    pays += [("edge", 5000, 1000), ("edge2", 5001, 1000)]
    receipts += [("edge", 6000, 11_000, 1.0, "bankwire"), ("edge2", 6001, 11_001, 1.0, "bankwire")]
    left = spark.createDataFrame(pays, "order_id string, event_id long, ts long")
    right = spark.createDataFrame(receipts, "order_id string, receipt_id long, ts long, amount double, "
                                            "platform string")
    got = rows_of_spark(reconcile_frames(left, right, 10_000))
    assert_same_rows(got, model_reconcile(pays, receipts, 10_000), "reconcile")


def test_reconcile_on_tables(spark, data_dir):
    out = P.reconcile(spark, data_dir)
    con = duck_for(data_dir)
    pays = con.execute("SELECT order_id, event_id, ts FROM order_events WHERE status = 'pay'").fetchall()
    receipts = con.execute("SELECT order_id, receipt_id, ts, amount, platform FROM pay_receipts").fetchall()
    assert_same_rows(rows_of_spark(out), model_reconcile(pays, receipts, 10_000), "reconcile")
