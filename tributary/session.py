"""Session settings and shared scratch storage.

Jobs read the shared checkpoint folder from ``spark.checkpoint.dir``.  A session
without one gets a fresh local folder only when it runs in local mode (tests,
laptops); on a cluster the setting must name shared storage.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keyed state of processors with timers and several state variables needs RocksDB."""
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", "") != ROCKSDB_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)


def build_session(app_name: str = "tributary", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir``.  When it is unset and the session runs
    in local mode, a new temporary folder is created and recorded in the
    session so later calls agree.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="tributary-ckpt-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder path under the shared checkpoint root."""
    name = "-".join(parts) if parts else "run"
    return os.path.join(checkpoint_root(spark), "tributary", f"{name}-{uuid.uuid4().hex[:12]}")


def ensure_rdd_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint()`` at the shared checkpoint root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "rdd"))


_SHIPPED: set[int] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package usable in Python workers.

    Operators that run Python in tasks (pandas UDFs, grouped maps, stateful
    processors) call this.  Functions and classes of this package travel by
    value, so Python workers (including those of stateful streaming operators)
    need not import it.
    """
    from pyspark import cloudpickle

    import tributary

    cloudpickle.register_pickle_by_value(tributary)
    distribute_package(spark)


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per SparkContext).

    Clusters that install the package on every executor lose nothing;
    elsewhere it is zipped and distributed with ``addPyFile``.
    """
    import zipfile

    try:
        sc = spark.sparkContext
    except Exception:
        return
    ident = id(sc._jsc)
    if ident in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    archive = os.path.join(tempfile.mkdtemp(prefix="tributary-code-"), "tributary.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(archive)
    _SHIPPED.add(ident)
