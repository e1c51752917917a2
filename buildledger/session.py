"""Session settings the jobs rely on, and the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in this package assumes.  ANSI arithmetic makes an overflowing total
# an error instead of a wrapped value; Variant parsing must accept repeated object keys (the
# last value wins, as JSON.parse does); AQE re-plans joins and splits skewed partitions at
# run time.
REQUIRED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "buildledger",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs need."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (for pandas UDFs), once per context.

    The package is zipped on the driver and handed to ``addPyFile``, which serves it to
    every executor.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="buildledger-pkg-"), "buildledger.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, os.path.dirname(package_dir)))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


def ensure_conf(spark: SparkSession) -> None:
    """Apply the runtime SQL settings on an existing session and ship the package."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    ship_package(spark)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``).

    Lineage cuts and job scratch tables live there so that any executor can read them
    after another one is lost.  The folder is never guessed: it must be configured.
    """
    root = spark.sparkContext.getCheckpointDir()
    if root:
        # SparkContext appends a per-application subfolder; scratch tables sit beside it.
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if not conf_dir:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        # A single-machine session (tests, local runs): a fresh temporary folder will do.
        conf_dir = tempfile.mkdtemp(prefix="buildledger-checkpoints-")
    spark.sparkContext.setCheckpointDir(conf_dir)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
