"""Model store: fitted models and model tables kept per input fingerprint.

A fit is keyed by the input tables (path, size and modification time of every file)
and its parameters.  The first job that needs a model fits and writes it under the
shared checkpoint folder; later jobs over the same inputs read it back, as a
dependency-tracked pipeline reuses stage outputs.  A marker written after the data
names the complete version folder, so a half-written entry stays invisible and a job
killed mid-write refits next time.
"""

from __future__ import annotations

import hashlib
import json
import os
import uuid
from collections.abc import Callable, Iterable
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession

from wattline.session import checkpoint_root

STORE_VERSION = "1"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _publish(spark: SparkSession, entry: str, version: str) -> None:
    """Point the entry's marker at a fully written version folder."""
    fs, p = _fs(spark, f"{entry}/_COMPLETE")
    out = fs.create(p, True)
    out.write(bytearray(version.encode()))
    out.close()


def _published(spark: SparkSession, entry: str) -> str | None:
    """The version folder the marker names, or None when the entry is not complete."""
    fs, p = _fs(spark, f"{entry}/_COMPLETE")
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
        version = reader.readLine()
    finally:
        stream.close()
    return f"{entry}/{version}" if version else None


def store_root(spark: SparkSession) -> str:
    """``<spark.checkpoint.dir>/wattline-model-store`` (shared across sessions when configured)."""
    base = spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{base.rstrip('/')}/wattline-model-store"


@lru_cache(maxsize=1)
def code_digest() -> str:
    """Digest of the package sources, so a code change never reuses an older fit."""
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    h = hashlib.sha256()
    for folder, _, files in sorted(os.walk(root)):
        for name in sorted(files):
            if name.endswith(".py"):
                with open(os.path.join(folder, name), "rb") as fh:
                    h.update(name.encode() + fh.read())
    return h.hexdigest()


def input_fingerprint(spark: SparkSession, paths: Iterable[str], params: dict | None = None) -> str:
    """Hash of every input file's path, size and modification time, the code and ``params``."""
    h = hashlib.sha256((STORE_VERSION + code_digest()).encode())
    for path in sorted(paths):
        fs, p = _fs(spark, path)
        files = fs.listFiles(p, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}|{st.getLen()}|{st.getModificationTime()}")
        for e in sorted(entries):
            h.update(e.encode())
    h.update(json.dumps(params or {}, sort_keys=True, default=str).encode())
    return h.hexdigest()[:24]


def entry_path(spark: SparkSession, name: str, fingerprint: str) -> str:
    return f"{store_root(spark)}/{name}/{fingerprint}"


def stored_path(spark: SparkSession, name: str, fingerprint: str, write: Callable[[str], None]) -> str:
    """Folder of the stored entry ``name`` for ``fingerprint``, written on first use.

    Every writer uses its own version folder and publishes it through the marker, so
    jobs that build the same entry at once never overwrite each other's files.
    """
    entry = entry_path(spark, name, fingerprint)
    version = _published(spark, entry)
    if version is None:
        tag = f"v-{uuid.uuid4().hex[:12]}"
        write(f"{entry}/{tag}")
        _publish(spark, entry, tag)
        version = f"{entry}/{tag}"
    return version


def cached_table(spark: SparkSession, name: str, fingerprint: str,
                 build: Callable[[], DataFrame]) -> DataFrame:
    """The stored table ``name`` for ``fingerprint``, built and written on first use."""
    return spark.read.parquet(stored_path(spark, name, fingerprint, lambda path: build().write.parquet(path)))
