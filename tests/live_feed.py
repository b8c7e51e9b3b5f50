"""The click feed cut into files, and runs of a streaming job that stop and go on."""

from __future__ import annotations

import os
import shutil

import pytest

from test_streaming import split_table

__all__ = ["clicks", "split_table", "stopped_and_resumed"]


@pytest.fixture(scope="module")
def clicks(spark, scratch_dir):
    """The click feed as five files in arrival order."""
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    return data_dir, split_table(spark, data_dir, "page_hits", ["ingest_time", "arrival_seq"], os.path.join(scratch_dir, "live-clicks"), 5)


def stopped_and_resumed(job, spark, clicks, scratch_dir, name):
    """The result after a run over the first two files and another over all, and the folder of its state."""
    data_dir, feed = clicks
    landing, base = (os.path.join(scratch_dir, f"{name}-{part}") for part in ("landing", "state"))
    os.makedirs(landing)
    files = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    for some in (files[:2], files[2:]):
        for f in some:
            shutil.copy2(os.path.join(feed, f), landing)  # a stream reads older files first
        result = job(spark, data_dir, source=landing, max_files=1, base=base)
    return result, base
