"""CSV ingestion jobs over the raw line table: tidy series, counts, drops, reports, messages."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from wattline.operators.csv_series import (alias_target, csv_messages, dropped_lines, file_headers,
                                           ingest_counts, parse_lines, schema_report, tidy_lines,
                                           to_metric_records)
from wattline.session import work_dir
from wattline.sources.tables import load
from wattline.sources.sinks import publish_records

TIDY_COLUMNS = ["source_file", "line_no", "ts", "fields"]


def load_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw CSV line table: (source_file, line_no, line)."""
    return load(spark, base_dir, "csv_lines")


def write_series(kept: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """One clean Parquet output per source file, each sorted by time.

    Range partitioning on (file, time) keeps every file's rows in time order across
    tasks while splitting a very large file over several of them.
    """
    (kept.repartitionByRange("source_file", "ts").sortWithinPartitions("source_file", "ts")
     .write.mode(mode).partitionBy("source_file").parquet(path))


def tidy_csv_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw CSV file as a clean time-indexed series, written one output per file.

    Rows kept per file and in total are written beside the series (``counts/``).
    """
    lines = load_lines(spark, base_dir)
    headers = file_headers(lines)
    kept = tidy_lines(parse_lines(lines, headers)).select(*TIDY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    out = work_dir(spark, "tidy_csv")
    write_series(kept, f"{out}/series", mode="overwrite")
    ingest_counts(headers, kept).write.mode("overwrite").parquet(f"{out}/counts")
    kept.unpersist()
    back = spark.read.schema(kept.schema).parquet(f"{out}/series")
    return back.select(*TIDY_COLUMNS)


def csv_ingest_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines kept per CSV file and in total (a row with a NULL file)."""
    lines = load_lines(spark, base_dir)
    headers = file_headers(lines)
    return ingest_counts(headers, tidy_lines(parse_lines(lines, headers)))


def csv_dropped_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every data line the tidy step drops, with the reason."""
    parsed = parse_lines(load_lines(spark, base_dir))
    out = work_dir(spark, "parsed_csv")
    parsed.write.parquet(out)
    parsed = spark.read.schema(parsed.schema).parquet(out)
    return dropped_lines(parsed, tidy_lines(parsed))


def schema_validation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-file schema report for the raw CSV series, written as JSON."""
    lines = load_lines(spark, base_dir)
    headers = file_headers(lines)
    report = schema_report(parse_lines(lines, headers), headers)
    out = work_dir(spark, "schema_report")
    report.write.mode("overwrite").json(out)
    return spark.read.schema(report.schema).json(out)


def aliased_csv_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tidy series whose power column is exposed as ``target``, with the raw name kept."""
    kept = tidy_lines(parse_lines(load_lines(spark, base_dir)))
    return alias_target(kept).select(*TIDY_COLUMNS, "alias_from")


def publish_csv_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every tidy CSV row sent as a keyed JSON message to a file sink standing in for the topic."""
    messages = csv_messages(tidy_lines(parse_lines(load_lines(spark, base_dir))))
    out = work_dir(spark, "csv_messages")
    publish_records(messages, out, fmt="parquet")
    return spark.read.schema(messages.schema).parquet(out)


def csv_to_metric_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wide tidy CSV readings reshaped to long metric records."""
    return to_metric_records(tidy_lines(parse_lines(load_lines(spark, base_dir))))


def tidy_csv(spark: SparkSession, raw_dir: str, clean_dir: str, mode: str = "errorifexists") -> DataFrame:
    """A folder tree of raw CSV files to clean per-file series and row counts.

    In order: read every file's lines, find and parse each file's time column, keep the
    first line per time, write one sorted Parquet output per file under
    ``clean_dir/series`` and the rows kept per file and in total under ``clean_dir/counts``.
    Returns the counts.  An existing output is an error unless ``mode`` says otherwise.
    """
    from wattline.sources.tables import read_csv_lines
    lines = read_csv_lines(spark, raw_dir)
    kept = tidy_lines(parse_lines(lines)).select(*TIDY_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    write_series(kept, f"{clean_dir}/series", mode=mode)
    counts = ingest_counts(file_headers(lines), kept)
    counts.write.mode(mode).parquet(f"{clean_dir}/counts")
    kept.unpersist()
    return spark.read.parquet(f"{clean_dir}/counts")
