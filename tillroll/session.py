"""Session settings and shared storage locations.

Jobs that cut lineage or write intermediate tables put them under the
folder the cluster names in ``spark.checkpoint.dir`` (shared storage on a
real cluster), never in a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a deployment of these jobs is expected to carry.  Adaptive
# execution re-plans joins from runtime sizes, coalesces small shuffle
# partitions and splits skewed join partitions (one customer may hold a
# large share of all purchases).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "tillroll", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or return) a session carrying :data:`RECOMMENDED_CONF`."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


OUTPUT_ROOT_KEY = "tillroll.output.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder jobs write intermediate and output tables under.

    It is ``tillroll.output.root`` when the session sets it (a runtime
    setting, handy to give one run its own folder), otherwise the folder
    named by ``spark.checkpoint.dir`` or set with ``setCheckpointDir``.
    Raises when the session names none: jobs must not fall back to a
    machine-local folder on a cluster.
    """
    root = spark.conf.get(OUTPUT_ROOT_KEY, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for "
            "intermediate tables and streaming checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tillroll/{job}/{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A stable folder for ``job`` under the checkpoint root (reruns replace),
    one for each ``source`` folder where it is given."""
    folder = f"{checkpoint_root(spark)}/tillroll/{job}"
    return f"{folder}/{hashlib.sha1(source.encode()).hexdigest()[:12]}" if source else folder


def run_concurrently(tasks, max_workers: int = 4) -> list:
    """Run independent Spark actions (for example writes of separate tables)
    as concurrent jobs from a small pool of driver threads.

    Each action is a full Spark job; running them side by side lets the
    scheduler fill idle task slots while one job waits on another's tail.
    Results come back in the order of ``tasks``; the first failure is
    raised after all have finished.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1 or max_workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = [pool.submit(t) for t in tasks]
        return [f.result() for f in futures]
