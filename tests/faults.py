"""Fault injection helpers that simulate commit failures and executor loss."""

from contextlib import contextmanager
from unittest.mock import patch

import pytest

from tripmill.sources.folders import Folder

ERROR_MESSAGE = "made-up outage"


@contextmanager
def breaks_when_committing(table, after_commits=0):
    """Inject a commit failure and expect the block to raise: data files are written, but no version lists them."""
    original_publish = Folder.publish_text
    allowed_commits = iter(range(after_commits))

    def failing_publish(folder, name, text):
        if (
            folder.uri == f"{table.path}/_versions"
            and next(allowed_commits, None) is None
        ):
            raise OSError(ERROR_MESSAGE)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", failing_publish), pytest.raises(
        Exception, match=ERROR_MESSAGE
    ):
        yield


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by discarding all cached blocks and shuffle output before every commit."""
    original_publish = Folder.publish_text
    sc = spark.sparkContext
    spark_env = sc._jvm.org.apache.spark.SparkEnv.get()

    def publish_after_executor_loss(folder, name, text):
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in list(sc._jsc.getPersistentRDDs()):
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        original_publish(folder, name, text)

    with patch.object(Folder, "publish_text", publish_after_executor_loss):
        yield
