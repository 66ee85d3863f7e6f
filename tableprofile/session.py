"""Where jobs keep their state: a shared folder named by the session.

Jobs that store copies, keep streaming progress or cut lineage write under the
folder in ``spark.checkpoint.dir``, which on a cluster must be shared storage.
Only a local session without that setting gets a fresh folder of its own.
"""

from __future__ import annotations

import os
import re
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

_LOCAL_ROOTS: dict[str, str] = {}


def _is_remote(spark: SparkSession) -> bool:
    """True for a Spark Connect session, which has no SparkContext on this side."""
    return type(spark).__module__.startswith("pyspark.sql.connect")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job state, from ``spark.checkpoint.dir``.

    A local session without the setting gets a new temporary folder (and uses
    it as the checkpoint folder too); any other session must set it.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _LOCAL_ROOTS:
        return _LOCAL_ROOTS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    root = tempfile.mkdtemp(prefix="tableprofile-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(os.path.join(root, "checkpoints"))
    _LOCAL_ROOTS[app] = root
    return root


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under :func:`work_root` for one job's state, named by ``parts``."""
    clean = [re.sub(r"[^A-Za-z0-9._-]+", "_", p) for p in parts]
    return "/".join([work_root(spark), *clean])


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, shared with no other run."""
    return job_dir(spark, name, uuid.uuid4().hex)


def materialize(df):
    """Computes ``df`` once and cuts its lineage, for a result read by several branches.

    The rows go to the session's checkpoint folder (shared storage on a
    cluster), so a lost executor does not force the whole input to be read again.
    """
    from pyspark import StorageLevel

    spark = df.sparkSession
    if _is_remote(spark):
        # A remote (Spark Connect) session checkpoints in the server's own folder.
        return df.checkpoint(eager=True)
    work_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/checkpoints")
    # Without a persisted copy, writing the checkpoint would compute df a second time.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return kept.checkpoint(eager=True)
    finally:
        kept.unpersist()


@contextmanager
def cached(df):
    """``df`` kept on the executors while several small results are computed from it.

    Nothing is written to shared storage; a lost executor's part is computed again.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def computed_once(df):
    """``df`` with its columns fenced off from filter pushdown.

    Catalyst pushes a filter on a computed column below the projection that
    computes it by copying the expression into the filter; for an expensive
    expression (parsing a whole file) that means computing it twice. Passing
    the row through a one-element ``inline`` makes the columns generator
    output, which filters are not pushed through, so each is computed once.
    """
    from pyspark.sql import functions as F

    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
