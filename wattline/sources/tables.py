"""Readers for raw tables, with the arrival position kept as a column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline import schemas
from wattline.operators.joins import bounded_broadcast
from wattline.session import table_path, work_dir

# Files whose row offsets may be shipped to every task: a path and a number each, some 20 MB.
BROADCAST_MAX_FILES = 100_000


def read_table(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a flat or Hive-partitioned table; a missing path raises."""
    return spark.read.format(fmt).load(path)


def read_link_events(spark: SparkSession, path: str, fmt: str = "json") -> DataFrame:
    """Link events with the fixed nested schema, all fields nullable.

    JSON lines (or one-line JSON arrays) are read without schema inference; Parquet is
    read as stored and cast to the same schema.
    """
    if fmt == "json":
        return spark.read.schema(schemas.LINK_EVENT).json(path)
    df = spark.read.format(fmt).load(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LINK_EVENT])


def read_metric_records(spark: SparkSession, path: str) -> DataFrame:
    """NDJSON metric records; blank lines are skipped and a malformed line fails the read."""
    return (spark.read.schema(schemas.METRIC_RECORD)
            .option("mode", "FAILFAST").json(path))


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Node dimension stored as one indented JSON array."""
    return spark.read.option("multiLine", True).json(path)


def with_row_address(df: DataFrame, file: str = "row_file", row: str = "row_index") -> DataFrame:
    """Add the file a row came from and its 0-based index there (batch or stream).

    The pair orders rows as :func:`with_position` does, needs no count of other files and
    stays the same when files arrive later.  Must be applied directly to a Parquet scan.
    """
    return df.select("*", F.col("_metadata.file_path").alias(file), F.col("_metadata.row_index").alias(row))


def resolve_positions(df: DataFrame, table: DataFrame, name: str = "pos", file: str = "row_file",
                      row: str = "row_index") -> DataFrame:
    """Turn row addresses into 0-based row numbers of ``table``, a Parquet scan.

    Files are ordered by path and offset by the row counts of the files before them.  The
    offsets have one row per file; they are broadcast only for up to ``BROADCAST_MAX_FILES``.
    """
    n_files = len(table.inputFiles())
    if n_files <= 1:
        return df.withColumn(name, F.col(row)).drop(file, row)
    counts = table.groupBy(F.col("_metadata.file_path").alias(file)).agg(F.count(F.lit(1)).alias("_wl_n"))
    order = Window.orderBy(file).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(file, F.coalesce(F.sum("_wl_n").over(order), F.lit(0)).alias("_wl_offset"))
    if n_files <= BROADCAST_MAX_FILES:
        offsets = F.broadcast(offsets)
    return (df.join(offsets, file).withColumn(name, F.col("_wl_offset") + F.col(row))
            .drop(file, row, "_wl_offset"))


def with_position(df: DataFrame, name: str = "pos") -> DataFrame:
    """Add the 0-based row number in table order to a Parquet scan."""
    return resolve_positions(with_row_address(df, "_wl_file", "_wl_row"), df, name, "_wl_file", "_wl_row")


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan with fewer partitions than the cluster has cores over all cores.

    A table stored as a few large row groups scans in a few tasks; the CPU-heavy text
    parsing that follows then runs on a few cores.  Round-robin repartitioning fixes
    that; a scan that is already wide (any large, many-file table) is left alone, so
    big inputs are never reshuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() * 2 <= cores:
        return df.repartition(cores)
    return df


def load(spark: SparkSession, base_dir: str, name: str, position: str | None = None) -> DataFrame:
    """Read raw table ``name`` from a folder of tables, optionally with its position."""
    df = spark.read.parquet(table_path(base_dir, name))
    return spread(with_position(df, position) if position else df)


def load_link_events(spark: SparkSession, base_dir: str, position: str | None = None) -> DataFrame:
    """The link-event table from a folder of tables, cast to the fixed event schema."""
    df = load(spark, base_dir, "link_events", position)
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.LINK_EVENT]
    if position:
        cols.append(F.col(position))
    return df.select(*cols)


def read_csv_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every CSV file under ``root`` as (source_file, line_no, line), 1-based line numbers.

    A large file is read by several tasks, each from a block of it.  Rows of a block come in
    order, so a line's number is its place in the block plus the lines of the blocks before.
    Those are counted in a pass of their own and stored, one row for each block.  Lines end
    with a line feed, with or without a carriage return; an empty file has none.
    The resulting frame feeds the same tidy step as a stored line table.
    """
    block = ["source_file", "_block"]
    lines = (spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", pattern).option("lineSep", "\n").text(root)
             .select(F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"), F.regexp_replace("value", r"\r\z", "").alias("line")))
    before = Window.partitionBy("source_file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy(*block).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_lines")).select(
        *block, (F.coalesce(F.sum("_lines").over(before), F.lit(0)) - F.col("_first") + 1).alias("_shift"))
    path = f"{work_dir(spark, 'csv_blocks')}/blocks"
    blocks.write.parquet(path)
    return lines.join(bounded_broadcast(spark.read.parquet(path)), block).select(
        "source_file", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
