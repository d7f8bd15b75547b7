"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps and adaptive execution so that
# skewed keys are split and small shuffles coalesced at run time.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings above to an existing session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    A cluster names a folder every executor can reach; that setting is read
    from the session and never replaced.  On a cluster it raises when the
    setting is missing, so that no job falls back to a machine-local folder.
    A local-mode session runs every executor on this machine, so there a
    fresh folder is made and set when none is named.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="bankwright-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job outputs")
    return root


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint root for one job's outputs."""
    return os.path.join(checkpoint_root(spark), f"{label}-{uuid.uuid4().hex[:12]}")


# Texts and pages are long, so batches for Python stages are cut by size: Spark's own
# limit of 64 MB takes several times that in the executor and in each of its workers.
ARROW_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "8388608b"

_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers on every executor.

    Stages that run Python per partition (``mapInArrow``, ``applyInPandas``)
    call functions of this package, which workers import by name.  The
    package is zipped once per application and added with ``addPyFile``,
    which copies it to every executor itself; when the package is already on
    the workers' path (an installed wheel) this is harmless.  The zip goes
    under the checkpoint folder when that is a local path, else into a
    folder on the driver, since only the driver reads it.

    Also bounds the bytes of one batch, unless the session has a bound of its own.
    """
    # With a default given, only a value that somebody set is returned, never Spark's own.
    if spark.conf.get(ARROW_BATCH, None) is None:
        spark.conf.set(ARROW_BATCH, ARROW_BATCH_BYTES)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import shutil
    import tempfile

    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    if "://" in root and not root.startswith("file:"):
        target = tempfile.mkdtemp(prefix="bankwright-package-")
    else:
        target = scratch_path(spark, "python-package").replace("file:", "", 1)
        os.makedirs(target, exist_ok=True)
    archive = shutil.make_archive(
        os.path.join(target, "bankwright"), "zip", root_dir=os.path.dirname(package_dir), base_dir="bankwright"
    )
    sc.addPyFile(archive)
    _SHIPPED.add(app)
