"""Session helpers: shared scratch locations, intermediate results and cluster settings."""

from __future__ import annotations

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage there and round-trip jobs write there.
    The folder is read from the session. Only a local-mode session without
    one (a single machine, where a private folder is shared by every task)
    gets a fresh temporary folder; on a cluster a missing setting is an error.
    """
    sc = spark.sparkContext
    directory = sc.getCheckpointDir()
    if not directory:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if configured:
            sc.setCheckpointDir(configured)
        elif sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="kinrank-checkpoints-"))
        else:
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for it")
        directory = sc.getCheckpointDir()
    return directory


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/kinrank-{label}-{uuid.uuid4().hex}"


_persisted: ContextVar[list[DataFrame] | None] = ContextVar("persisted", default=None)


@contextlib.contextmanager
def released_after() -> Iterator[None]:
    """Release at the end of the block what :func:`materialize` persists in it, so that a stream's batches leave nothing behind."""
    token = _persisted.set(kept := [])
    try:
        yield
    finally:
        _persisted.reset(token)
        for df in reversed(kept):
            df.unpersist()


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once for a plan that reads it in several branches.

    Branches of one plan that filter the same aggregate differently cannot
    share its shuffle (the optimizer pushes each branch's filter below the
    aggregate, so the subtrees differ), and each would recompute it. A
    persisted DataFrame is substituted into every branch before
    optimization, so it is computed once, lazily, by the first job that
    needs it. Blocks spill to disk under memory pressure, and a lost executor's
    blocks are recomputed from lineage.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    if (kept := _persisted.get()) is not None:
        kept.append(df)
    return df


# Settings the jobs are designed around on a large cluster. Adaptive execution
# coalesces small shuffle partitions, splits skewed join partitions (a
# business holding a tenth of all reviews, a celebrity's edges) and turns
# joins with small measured sides into broadcasts; the initial partition
# count only needs to be high enough that no partition of the largest shuffle
# exceeds the advisory size before coalescing.
CLUSTER_SETTINGS: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}
