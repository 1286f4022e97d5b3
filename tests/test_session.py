"""Session helpers: shared folder lookup and concurrent job submission."""

from __future__ import annotations

import time

from ordermill.session import RECOMMENDED_CONF, new_work_dir, run_concurrently, shared_dir


def test_shared_dir_comes_from_the_session(spark):
    base = shared_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert first.startswith(base + "/ordermill-x-") and first != second


def test_run_concurrently_keeps_order_and_overlaps():
    def slow(i: int) -> int:
        time.sleep(0.2)
        return i * i

    began = time.perf_counter()
    assert run_concurrently(slow, range(8), parallel=8) == [i * i for i in range(8)]
    assert time.perf_counter() - began < 1.0
    assert run_concurrently(slow, [3], parallel=8) == [9]


def test_recommended_settings_are_applied(spark):
    for key in ("spark.sql.ansi.enabled", "spark.sql.adaptive.enabled", "spark.sql.session.timeZone"):
        assert spark.conf.get(key) == RECOMMENDED_CONF[key]
