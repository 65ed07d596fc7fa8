"""Session helpers: concurrent actions, output root."""

from __future__ import annotations

import pytest

from tillroll.session import checkpoint_root, run_concurrently


def test_run_concurrently_keeps_order_and_raises():
    assert run_concurrently([lambda i=i: i * i for i in range(6)], max_workers=3) == \
        [0, 1, 4, 9, 16, 25]

    def boom():
        raise ValueError("failed write")

    with pytest.raises(ValueError):
        run_concurrently([lambda: 1, boom], max_workers=2)


def test_output_root_prefers_runtime_setting(spark, scratch_dir):
    spark.conf.set("tillroll.output.root", scratch_dir)
    try:
        assert checkpoint_root(spark) == scratch_dir
    finally:
        spark.conf.unset("tillroll.output.root")
    assert checkpoint_root(spark)
