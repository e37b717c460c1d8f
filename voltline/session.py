"""Session settings the library relies on."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def configure_session(spark: SparkSession) -> SparkSession:
    """Pin the settings every operator assumes.

    * The session time zone is UTC, so TIMESTAMP values are instants and NTZ casts are exact.
    * Adaptive execution is on, so shuffle partitions are coalesced and skewed joins split at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names; one is created only when none is set.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  A local fallback is taken
    only for sessions (such as tests) that set none.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = tempfile.mkdtemp(prefix="voltline-ckpt-")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def cut_lineage(df):
    """Materialise ``df`` in the checkpoint folder and return a DataFrame reading it back."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh path below the checkpoint folder for intermediate tables of one run."""
    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex}")


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (needed by the few pandas-backed steps).

    The package folder is zipped once per Spark context and added with ``addPyFile``, which is
    how Spark distributes Python code to executors.
    """
    sc = spark.sparkContext
    if id(sc) in _SHIPPED:
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="voltline-pkg-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "voltline"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)
    _SHIPPED.add(id(sc))


def task_partitions(spark: SparkSession) -> int:
    """Partition count for compute-heavy grouped Python steps.

    Their input is small in bytes but expensive per group, so adaptive coalescing (which sizes
    partitions by bytes) would serialise them; an explicit count keeps every core busy."""
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    # many partitions per core, so that few groups share one and cores that finish early take the next
    return max(shuffle, 16 * spark.sparkContext.defaultParallelism)
