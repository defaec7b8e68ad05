"""Session helpers: shared work folders and lineage cuts.

Intermediate results that several later stages read (the deduplicated lines,
the feature lines, numbered keys) are written as parquet tables below the
folder the cluster names in ``spark.checkpoint.dir``. That cuts lineage,
survives lost executors and makes later stages read the same rows even
where an earlier step (a sampled range partitioning) could differ on
recomputation.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or the folder the
    SparkContext already checkpoints into).

    Raises when the session names none: a machine-local folder would break
    on a cluster, so the caller must configure one.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as parquet to a fresh folder under the shared folder and
    return a DataFrame reading it back.

    Later stages read the written rows instead of recomputing the lineage,
    columnar and compressed, with column pruning and filter pushdown; a lost
    executor costs nothing, since the rows sit in shared storage.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, "stage")
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def side_by_side(jobs: Mapping[str, Callable[[], T]]) -> dict[str, T]:
    """Results of independent Spark jobs, started together: while one waits for its last
    tasks or for the driver, others use the executors."""
    session = SparkSession.active()
    with ThreadPoolExecutor(max(len(jobs), 1)) as pool:
        started = {name: pool.submit(inheritable_thread_target(session)(job)) for name, job in jobs.items()}
        return {name: job.result() for name, job in started.items()}


@contextmanager
def default_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Hold those of ``settings`` that the session doesn't set itself, and take them back."""
    own = [key for key in settings if spark.conf.get(key, None) is None]
    for key in own:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in own:
            spark.conf.unset(key)


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/retail_star/{purpose}-{uuid.uuid4().hex}"
