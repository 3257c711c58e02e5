from __future__ import annotations

from threading import Barrier, get_ident

import pytest

from ledgerlake.concurrency import CONCURRENCY_SETTING, run_concurrently


@pytest.mark.parametrize("at_once", [1, 12])
def test_setting_controls_number_of_concurrent_jobs(spark, configure, at_once):
    configure(CONCURRENCY_SETTING, at_once)
    barrier = Barrier(at_once, timeout=30)

    def job() -> int:
        barrier.wait()
        return get_ident()

    assert len(set(run_concurrently(spark, *[job] * 24))) == at_once
