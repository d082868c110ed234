"""Helpers that the corpus operators share: reading, storing and splitting text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.session import ship_package, table_path, work_dir

#: Stands for a missing document id inside jobs that order or join on ids; it sorts first.
NO_ID = -(2 ** 63)
#: Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WORD_GAP = "[\\x20\\x09-\\x0D]+"


def read_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``documents`` table of a folder of tables."""
    return spark.read.parquet(table_path(base_dir, "documents"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared working folder and read back.

    Later jobs read the files instead of computing ``df`` again, and a lost executor
    costs at most the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores before it until ``docs`` has no column of that name."""
    taken = {name.lower() for name in docs.columns}
    while wanted.lower() in taken:
        wanted = "_" + wanted
    return wanted


def known_id(column: str | Column) -> Column:
    """A document id in which ``NO_ID`` replaces null, so joins and orders keep the row."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID)).cast("long")


def original_id(column: str | Column) -> Column:
    """The id that ``known_id`` was given."""
    return F.nullif(F.col(column) if isinstance(column, str) else column, F.lit(NO_ID))


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``df.mapInArrow`` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes; null becomes empty."""
    return column.fill_null("").cast(pa.large_binary()).to_pylist()


def small_batches(batches, max_bytes: int = 16 << 20):
    """Arrow batches cut so that each holds about ``max_bytes`` at most, one row at least."""
    for batch in batches:
        start = 0
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        while start < batch.num_rows:
            yield batch.slice(start, step)
            start += step


def list_array(flat: np.ndarray, lengths, kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from its concatenated values and the length of each row."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int32)
    np.cumsum(lengths, out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat, type=kind))
