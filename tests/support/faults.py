"""Fault injection helpers that simulate job crashes and executor loss."""

import itertools
import threading
from contextlib import contextmanager
from unittest import mock

from caskwork.storage.table_set import TableSet


class Stopped(Exception):
    """Raised to simulate the job being killed."""


def stop_before_publish(after=0):
    """Allow ``after`` publishes to succeed, then raise ``Stopped`` just before the next one."""
    return _inject_publish_failure(after, publish_first=False)


def stop_after_publish(after=0):
    """Allow ``after`` publishes to succeed, then raise ``Stopped`` just after the next one."""
    return _inject_publish_failure(after, publish_first=True)


@contextmanager
def losing_shuffle_outputs(spark, interval_seconds=0.7, at_most=15):
    """Periodically unregister all shuffle outputs to simulate executor loss."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = threading.Event()

    def remove_shuffle_outputs():
        for _ in range(at_most):
            if not stop_event.wait(interval_seconds):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    thread = threading.Thread(target=remove_shuffle_outputs)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def _inject_publish_failure(after, publish_first):
    original_publish = TableSet.publish
    call_counter = itertools.count()

    def publish_or_fail(table_set):
        should_fail = next(call_counter) >= after
        if publish_first or not should_fail:
            original_publish(table_set)
        if should_fail:
            raise Stopped

    return mock.patch.object(TableSet, "publish", publish_or_fail)
