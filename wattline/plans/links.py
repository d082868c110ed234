"""Link-event jobs: clean events, quarantine, gold windows and per-link summaries.

Each job takes a session and the folder holding the raw tables and returns a
DataFrame.  Jobs whose output is a stored table write it under a fresh folder of the
shared checkpoint root and return the table as read back, which also cuts lineage.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.operators.clean import (clean_events, complete_keys, dedup_events, filter_valid_transfers,
                                      prepare_events, reject_reasons)
from wattline.operators.gold import build_gold, link_windows, ratio, window_percentiles
from wattline.schemas import CLEAN_EVENT_COLUMNS, GOLD_COLUMNS, LINK_KEYS
from wattline.session import DELTA_CONF, work_dir
from wattline.sources.sinks import drop_folder, write_partitioned
from wattline.sources.tables import load_link_events, read_link_events

PER_LINK_KEYS = ("exec_unit_id", "src_node", "dst_node")


def read_back(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a written table with the schema of the frame that wrote it.

    Giving the schema keeps partition columns at their written types (a node name such
    as ``001`` stays text) and the columns in their original order.
    """
    reader = spark.read.format(fmt)
    if fmt != "delta":
        reader = reader.schema(like.schema)
    return reader.load(path).select(*like.columns)


def read_gold(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read a gold table back in gold column order."""
    return read_back(spark, path, like, fmt).select(*GOLD_COLUMNS)


def gold_frame(spark: SparkSession, base_dir: str, window: str = "5 minutes") -> DataFrame:
    """Gold windows over the link-event table, not yet written."""
    return build_gold(clean_events(load_link_events(spark, base_dir)), window)


def clean_link_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean transfer events: one row per execution id, valid transfers only."""
    return clean_events(load_link_events(spark, base_dir))


def dedup_events_per_link(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean events deduplicated per execution id and link, so multi-link runs keep every link."""
    return clean_events(load_link_events(spark, base_dir), keys=PER_LINK_KEYS)


def rejected_link_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantine of every dropped link event with the first rule it failed.

    The clean table and the quarantine are written side by side from one classified
    scan (``clean/`` and ``rejected/``); the quarantine is returned.
    """
    raw = load_link_events(spark, base_dir, position="pos")
    classified = reject_reasons(raw).persist(StorageLevel.MEMORY_AND_DISK)
    out = work_dir(spark, "link_events_cleaning")
    classified.filter(F.col("reason").isNull()).select(*CLEAN_EVENT_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/clean")
    (classified.filter(F.col("reason").isNotNull())
     .select("pos", "exec_unit_id", "src_node", "dst_node",
             F.col("raw_start_time").alias("start_time"), "reason")
     .write.mode("overwrite").parquet(f"{out}/rejected"))
    classified.unpersist()
    return spark.read.parquet(f"{out}/rejected")


def gold_link_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute gold windows, overwritten as Parquet partitioned by date."""
    return write_gold(load_link_events(spark, base_dir), work_dir(spark, "gold_5m"), mode="overwrite")


def gold_hourly_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly gold windows, overwritten as Parquet partitioned by date."""
    return write_gold(load_link_events(spark, base_dir), work_dir(spark, "gold_1h"), window="1 hour",
                      mode="overwrite")


def delta_available(spark: SparkSession) -> bool:
    """Whether the session has Delta Lake's settings (``DELTA_CONF``) and its classes."""
    if any(value not in (spark.conf.get(key, None) or "").split(",") for key, value in DELTA_CONF.items()):
        return False
    try:
        spark._jvm.java.lang.Class.forName(DELTA_CONF["spark.sql.extensions"])
        return True
    except Exception:
        return False


def write_gold(events: DataFrame, output: str, fmt: str = "parquet", window: str = "5 minutes",
               mode: str = "errorifexists", partition_cols: Sequence[str] = ("date",)) -> DataFrame:
    """Clean raw ``events``, total them per link and window, write them and return the whole table.

    ``mode`` is Spark's: ``overwrite`` replaces the table at ``output``, ``append`` adds to
    it.  A format whose connector is missing is an error; no other format takes its place.
    """
    spark = events.sparkSession
    if fmt == "delta" and not delta_available(spark):
        raise RuntimeError("format 'delta' needs the Delta Lake connector on the classpath, and a session with DELTA_CONF")
    gold = build_gold(clean_events(events), window)
    options = {"overwriteSchema": "true"} if fmt == "delta" and mode == "overwrite" else {}
    write_partitioned(gold, output, mode=mode, partition_cols=partition_cols, fmt=fmt, options=options)
    return read_gold(spark, output, gold, fmt)


def gold_job(spark: SparkSession, source: str, output: str, source_fmt: str = "json", **how) -> DataFrame:
    """The gold table of the event files at ``source`` (JSON lines; globs are allowed).

    ``how`` takes the format, window, mode and partition columns of :func:`write_gold`.
    """
    return write_gold(read_link_events(spark, source, source_fmt), output, **how)


def gold_job_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two loads into one gold table: the first half of the events replaces it, the rest is added.

    Each load is cleaned and totalled on its own (15-minute windows, a folder per source node).
    """
    raw = load_link_events(spark, base_dir, position="pos")
    half = raw.count() // 2
    out = work_dir(spark, "gold_job")
    how = {"window": "15 minutes", "partition_cols": ["src_node"]}
    write_gold(raw.filter(F.col("pos") < half).drop("pos"), out, mode="overwrite", **how)
    return write_gold(raw.filter(F.col("pos") >= half).drop("pos"), out, mode="append", **how)


def gold_link_windows_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute gold windows replacing the contents of a Delta table partitioned by date.

    A session without the Delta connector or its settings gets a warning and a Parquet table, which is
    replaced as a whole too.
    """
    fmt = "delta" if delta_available(spark) else "parquet"
    if fmt != "delta":
        warnings.warn("no Delta Lake connector in this session: the gold table is written as Parquet")
    return write_gold(load_link_events(spark, base_dir), work_dir(spark, "gold_5m_delta"), fmt, mode="overwrite")


def merge_batch(stored: DataFrame, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bring a batch of raw events into ``stored`` survivors, one row per execution id.

    Returns the dates to be written again, and the survivors on those dates.  The dates are
    those of the batch's own rows and those that lose a stored row to the batch.  Which row
    survives is a minimum, so stored survivors stand for all earlier rows: of them, only
    those that share an id with the batch, or lie on such a date, are looked at.
    """
    typed = prepare_events(batch)
    fresh = dedup_events(typed, candidates=complete_keys()).withColumn("_new", F.lit(1))
    ids = fresh.select(F.col("exec_unit_id").alias("_id"))
    same_id = F.col("exec_unit_id").eqNullSafe(F.col("_id"))
    rivals = stored.join(ids, same_id, "left_semi").withColumn("_new", F.lit(0))
    won = dedup_events(rivals.unionByName(fresh), tiebreak=["_new"]).filter("_new = 1").drop("_new")
    won_ids = won.select(F.col("exec_unit_id").alias("_id"))
    beaten = rivals.join(won_ids, same_id, "left_semi")
    dates = typed.select("date").where(F.col("date").isNotNull()).union(beaten.select("date")).distinct()
    kept = stored.join(dates, "date", "left_semi").join(won_ids, same_id, "left_anti")
    return dates, kept.select(*stored.columns).unionByName(won)


def gold_incremental_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load events in two batches, rewriting only the dates the second batch affects.

    Batch 1 (the first half in table order) builds the table and stores its surviving
    events by date.  Batch 2 is merged into those, and exactly the dates it affects are
    replaced; a date left without windows loses its partition.  Running the second step
    again writes the same partitions, so a restart never duplicates rows.
    """
    raw = load_link_events(spark, base_dir, position="pos")
    half = raw.count() // 2
    out = work_dir(spark, "gold_incremental")
    table, events = f"{out}/gold", f"{out}/events"
    first = dedup_events(prepare_events(raw.filter(F.col("pos") < half).drop("pos")), candidates=complete_keys())
    write_partitioned(first, events, mode="overwrite")
    stored = read_back(spark, events, first)
    gold = build_gold(filter_valid_transfers(stored))
    write_partitioned(gold, table, mode="overwrite")

    dates, survivors = merge_batch(stored, raw.filter(F.col("pos") >= half).drop("pos"))
    refreshed = build_gold(filter_valid_transfers(survivors)).persist(StorageLevel.MEMORY_AND_DISK)
    write_partitioned(refreshed, table, mode="overwrite", only_touched=True)
    emptied = dates.join(refreshed.select("date"), "date", "left_anti").collect()
    refreshed.unpersist()
    for row in emptied:  # at most one per date of the batch
        drop_folder(spark, f"{table}/date={row['date']}")
    return read_gold(spark, table, gold)


def link_window_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly median throughput and 95th-percentile loss per link, with value counts."""
    clean = clean_events(load_link_events(spark, base_dir))
    aggs = [F.count(F.lit(1)).alias("n_events"),
            F.count("throughput_mbps").alias("n_throughput"),
            F.count("packet_loss_percent").alias("n_loss"), *window_percentiles()]
    return link_windows(clean, "1 hour", aggregates=aggs).drop("window_end_ts")


def link_energy_per_mb_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily energy per delivered megabyte for each link."""
    clean = clean_events(load_link_events(spark, base_dir))
    daily = clean.groupBy(*LINK_KEYS, "date").agg(
        F.count(F.lit(1)).alias("n_events"), F.sum("energy_Wh").alias("sum_energy_Wh"),
        F.sum("effective_mb").alias("sum_effective_mb"))
    return daily.withColumn("energy_Wh_per_effective_mb", ratio("sum_energy_Wh", "sum_effective_mb"))


def link_series_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each link's gold series with its 1-based position, written one sorted folder per link.

    A link's series is bounded by the time span over the window width, so one task
    per link sorts it.
    """
    gold = gold_frame(spark, base_dir)
    order = Window.partitionBy(*LINK_KEYS).orderBy("window_start_ts", "date")
    series = gold.withColumn("seq", F.row_number().over(order))
    out = work_dir(spark, "link_series")
    write_partitioned(series, out, partition_cols=LINK_KEYS, sort_cols=["seq"])
    back = read_back(spark, out, series)
    return back.select(*GOLD_COLUMNS, F.col("seq").cast("int").alias("seq"))
