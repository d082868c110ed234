"""Spark session defaults and the shared working folder for job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, AQE for runtime re-planning and skew
# splitting, Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}

# What a session needs to write Delta tables, beside the connector's packages:
# build_session(conf=DELTA_CONF).
DELTA_CONF = {
    "spark.sql.extensions": "io.delta.sql.DeltaSparkSessionExtension",
    "spark.sql.catalog.spark_catalog": "org.apache.spark.sql.delta.catalog.DeltaCatalog",
}


def build_session(app_name: str = "wattline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or get a session with the library's defaults.

    ``master`` is left to the launcher when ``None``.  On a cluster, size
    ``shuffle_partitions`` so one shuffle partition stays within a few hundred MB.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The setting is read from the session.  Only a local-mode session without one gets
    a fresh temporary folder, so tests run unconfigured; a cluster must name a shared
    folder, because a machine-local one is invisible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="wattline-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job's outputs."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/wattline/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access (local filesystems only)."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    return path


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of raw tables.

    A table is either ``<base>/<name>.parquet`` (file or folder) or ``<base>/<name>``.
    """
    base = base_dir.rstrip("/")
    candidate = f"{base}/{name}.parquet"
    plain = local_path(candidate)
    if "://" in base or os.path.exists(plain):
        return candidate
    if os.path.exists(local_path(f"{base}/{name}")):
        return f"{base}/{name}"
    return candidate


def ship_package(spark: SparkSession) -> None:
    """Make ``wattline`` importable in Python workers, once per Spark context.

    The package is zipped into the shared checkpoint folder and registered with
    ``addPyFile``, so pandas UDFs work wherever the driver was started from.
    """
    sc = spark.sparkContext
    if getattr(sc, "_wattline_shipped", False):
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{checkpoint_root(spark).rstrip('/')}/wattline-pyfiles/{uuid.uuid4().hex[:12]}/wattline.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path, True)
    out.write(bytearray(buf.getvalue()))
    out.close()
    sc.addPyFile(target)
    sc._wattline_shipped = True
