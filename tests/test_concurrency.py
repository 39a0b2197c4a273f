import threading
import time

import pytest

from eventmart.concurrency import run_concurrently
from eventmart.sources import files, scratch


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = threading.Barrier(2, timeout=30)

    def count_rows(size):
        barrier.wait()
        return spark.range(size).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(3)) == [
        5,
        3,
    ]


def test_error_is_raised_only_after_all_steps_finish(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append("slow")

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed == ["slow"]


def test_steps_inherit_caller_scratch_scope(spark):
    with scratch.scope():
        (folder,) = run_concurrently(
            spark, lambda: scratch.create_scoped_folder(spark, "step")
        )
        assert files.exists(spark, folder)
    assert not files.exists(spark, folder)


def test_each_step_gets_its_own_copy_of_local_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def append_to_property(suffix):
        sc.setLocalProperty("load", sc.getLocalProperty("load") + suffix)
        barrier.wait()
        return sc.getLocalProperty("load")

    def parent_step():
        sc.setLocalProperty("load", "nightly")
        return run_concurrently(
            spark,
            lambda: append_to_property(" users"),
            lambda: append_to_property(" events"),
        )

    assert run_concurrently(spark, parent_step) == [["nightly users", "nightly events"]]
