"""Writers: partitioned tables, flat tables, JSON reports and keyed message records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_partitioned(df: DataFrame, path: str, mode: str = "errorifexists",
                      partition_cols: Sequence[str] = ("date",), fmt: str = "parquet",
                      options: dict[str, str] | None = None, only_touched: bool = False,
                      sort_cols: Sequence[str] = ()) -> None:
    """Write ``df`` clustered by its partition columns.

    A rebalance on the partition columns gives few files per partition, while AQE
    splits a partition that is much larger than the rest, so a hot date is written by
    several tasks instead of one.  By default an existing table is an error; with
    ``mode="overwrite"`` the caller replaces the whole table, or with ``only_touched``
    only the partitions present in ``df``.

    Folder names cannot tell empty text from NULL, so a text column stays in the files and
    the folders are named by a copy, ``<column>_part``.  With ``sort_cols`` every folder is
    one sorted output: its rows go through one task.
    """
    text = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)} & set(partition_cols)
    cols = [f"{c}_part" if c in text else c for c in partition_cols]
    df = df.withColumns({f"{c}_part": F.col(c) for c in text}) if text else df
    if sort_cols:
        df = df.repartition(*cols).sortWithinPartitions(*cols, *sort_cols)
    elif cols:
        df = df.hint("rebalance", *cols)
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if fmt != "delta":
        writer = writer.option("partitionOverwriteMode", "dynamic" if only_touched else "static")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.save(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", by: str | None = None,
                fmt: str = "parquet") -> None:
    """Write a flat table, or one output folder per value of ``by`` (for example a source file)."""
    write_partitioned(df, path, mode, [by] if by else [], fmt)


def write_json(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write rows as JSON lines; NULL fields are written as explicit nulls."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)


def to_messages(df: DataFrame, key: str = "key", value_cols: Sequence[str] | None = None) -> DataFrame:
    """Key plus a JSON ``value`` of the chosen columns, the shape every message sink takes."""
    cols = list(value_cols) if value_cols else [c for c in df.columns if c != key]
    value = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(F.col(key).alias("key"), value.alias("value"))


def publish_records(messages: DataFrame, target: str, fmt: str = "kafka",
                    options: dict[str, str] | None = None) -> None:
    """Deliver ``key``/``value`` rows to a topic (``fmt='kafka'``, ``target`` = topic) or a folder.

    The Kafka sink needs its connector on the classpath; any file format takes the same
    frame, so a landing folder can stand in for the topic.
    """
    if fmt == "kafka":
        (messages.write.format("kafka").options(**(options or {}))
         .option("topic", target).save())
    else:
        messages.write.mode("append").format(fmt).options(**(options or {})).save(target)


def drop_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
