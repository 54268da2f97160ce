"""Session settings every job relies on, and where jobs keep their working files."""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()

# Settings a job needs to be correct. Window bounds and ISO-8601 text are defined
# in UTC, so the session time zone is pinned before any plan is built.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
}

# Settings that only affect speed; applied when the session has not chosen them.
ADVISED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on, ship the package to executors, and
    return the session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    for key, value in ADVISED_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``tickwork`` importable in executor Python workers.

    Executors unpickle the functions passed to ``mapInArrow`` and
    ``applyInArrow`` by module name, so the package travels with the job as a
    zip added with ``addPyFile`` (once per application). Deployments that
    install the package on every node or pass it with ``--py-files`` can skip
    this by setting ``tickwork.ship=false``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED or spark.conf.get("tickwork.ship", "true") == "false":
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tickwork-pkg-"), "tickwork.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package)))
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a table in the shared folder and read it back.

    Used where a plan would otherwise recompute an intermediate for each of its
    consumers (or for each job an operator triggers). The table lives on the
    cluster's shared storage, so a lost executor does not force a recomputation
    from the input; the write goes through adaptive execution, which sizes its
    files to the data, and readers get Parquet column pruning and statistics.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, 'intermediate')}/table"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage every
    executor can reach; without it a cluster job stops with an error. A local
    session without one (a test) gets a fresh folder, registered as the
    checkpoint directory.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to storage every executor can reach; "
                "jobs write checkpoints and intermediate tables there"
            )
        configured = tempfile.mkdtemp(prefix="tickwork-")
        spark.conf.set("spark.checkpoint.dir", configured)
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder under the shared folder for one run of ``job``."""
    base = shared_dir(spark)
    path = f"{base}/{job}/run-{uuid.uuid4().hex[:12]}"
    if spark.sparkContext.master.startswith("local") and ("://" not in path or path.startswith("file:")):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
