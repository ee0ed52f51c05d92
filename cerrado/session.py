"""Session settings the jobs are written for, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Text that one task of a large shuffle should get, about.
TASK_TEXT_BYTES = 32 << 20

# Settings every job relies on: UTC wall clock, adaptive execution (runtime
# broadcast of small sides, skew-split of hot join keys, coalescing of small
# shuffle partitions) and ANSI semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}


def build_session(master: str | None = None, app: str = "cerrado", shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above.

    The launcher (``spark-submit`` or the cluster's defaults) names the master
    and the number of shuffle partitions; both are set here only when given.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def tasks_for(text_bytes: int) -> int:
    """How many tasks should share rows with so many bytes of text, whatever the session's settings say."""
    return -(-text_bytes // TASK_TEXT_BYTES)


@contextmanager
def shuffle_tasks(spark: SparkSession, least: int) -> Iterator[None]:
    """Deal out the shuffles of queries run inside to ``least`` tasks, if the session's setting names fewer.

    Adaptive execution would join such partitions again, so it leaves them as
    they are meanwhile. The session's own settings return afterwards.
    """
    number, joined = "spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled"
    wanted = {number: str(least), joined: "false"} if least > int(spark.conf.get(number)) else {}
    before = {key: spark.conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that the driver and all executors share, for intermediate tables and checkpoints.

    That is the folder already set on the context, else the one that
    ``spark.checkpoint.dir`` names. In local mode, where every task runs on one
    machine, a new temporary folder serves when neither is set; on a cluster
    that is an error, because executors would not see each other's files.
    """
    context = spark.sparkContext
    held = context._jsc.sc().getCheckpointDir()
    if held.isDefined():
        return held.get()
    named = spark.conf.get("spark.checkpoint.dir", None)
    if not named:
        if not context.master.startswith("local") or context.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        named = tempfile.mkdtemp(prefix="cerrado-shared-")
    context.setCheckpointDir(named)
    return context._jsc.sc().getCheckpointDir().get()


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one job run.

    Jobs that must write intermediate or output tables (upserted versions,
    stream checkpoints, quality failures) write them here unless the caller
    passes an explicit location.
    """
    return f"{shared_folder(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
