"""Cleaning of raw link events: parsed times, flat energy, complete keys, one row per id.

The order of the rules matters and follows the gold job: rows without a link or start
time are dropped first; then one row survives per execution id; only then are
self-links and non-positive durations removed, so an invalid row can still displace a
valid one with the same id.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.times import parse_iso_utc, utc_date
from wattline.schemas import CLEAN_EVENT_COLUMNS

EVENT_MEASURES = ("duration_s", "data_amount_mb", "bandwidth_req_mbps", "throughput_mbps",
                  "jitter_ms", "packet_loss_percent")
ENERGY_FIELDS = (("tx_Wh", "total_tx_Wh"), ("rx_Wh", "total_rx_Wh"),
                 ("energy_Wh", "total_energy_Wh"), ("effective_mb", "MB"))
REQUIRED_KEYS = ("src_node", "dst_node", "start_ts")


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so it is skipped by aggregates and fails ``> 0`` tests."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(col), col)


def parse_event_times(df: DataFrame) -> DataFrame:
    """Add ``start_ts``, ``end_ts`` (ISO text, NULL when unparseable) and UTC ``date``."""
    return (df.withColumn("start_ts", parse_iso_utc("start_time"))
              .withColumn("end_ts", parse_iso_utc("end_time"))
              .withColumn("date", utc_date("start_ts")))


def flatten_energy(df: DataFrame) -> DataFrame:
    """Lift ``energy_results`` to flat columns; a NULL struct gives NULL fields."""
    cols = {flat: nan_to_null(F.col("energy_results")[field]) for flat, field in ENERGY_FIELDS}
    return df.withColumns(cols).drop("energy_results")


def null_nan_measures(df: DataFrame, cols: Sequence[str] = EVENT_MEASURES) -> DataFrame:
    """Replace NaN by NULL in the measure columns."""
    return df.withColumns({c: nan_to_null(c) for c in cols})


def prepare_events(df: DataFrame) -> DataFrame:
    """Raw events to typed rows with the clean column set (plus any extra columns kept)."""
    extra = [c for c in df.columns
             if c not in ("start_time", "end_time", "energy_results") and c not in CLEAN_EVENT_COLUMNS]
    out = flatten_energy(null_nan_measures(parse_event_times(df)))
    return out.select(*CLEAN_EVENT_COLUMNS, *extra)


def drop_incomplete(df: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Drop rows with a NULL in any required column."""
    return df.dropna(subset=list(required))


def dedup_events(df: DataFrame, keys: Sequence[str] = ("exec_unit_id",),
                 tiebreak: Sequence[str] = (), candidates: Column | None = None) -> DataFrame:
    """Keep one row per ``keys`` (NULL keys form one group).

    The survivor has the earliest ``start_ts``, then the smallest link, then the
    smallest remaining columns in column order, NULLs first; ``tiebreak`` columns (for
    example the arrival position) decide between exact copies.  Only rows meeting
    ``candidates`` compete; a group without any yields no row.  This is a
    ``min(struct)`` aggregate rather than a ranking window: partial aggregation
    reduces a hot id (or the NULL id) to a row per mapper, so no task receives all of one
    key's rows.  The price is a sort before the shuffle as well as after it.  Folding ``candidates`` into the aggregate, instead of filtering first,
    keeps the parsed columns computed once per row.
    """
    keys = list(keys)
    first = ["start_ts"] + [c for c in ("src_node", "dst_node") if c not in keys]
    rest = [c for c in df.columns if c not in keys and c not in first and c not in tiebreak]
    order = first + rest + list(tiebreak)
    row = F.struct(*order)
    if candidates is not None:
        row = F.when(candidates, row)
    best = df.groupBy(*keys).agg(F.min(row).alias("_best")).filter(F.col("_best").isNotNull())
    return best.select(*keys, *[F.col("_best")[c].alias(c) for c in order]).select(*df.columns)


def complete_keys(required: Sequence[str] = REQUIRED_KEYS) -> Column:
    """True when every required column is non-NULL."""
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def valid_transfer(src: str = "src_node", dst: str = "dst_node",
                   duration: str = "duration_s") -> Column:
    """A transfer between two different nodes with a positive duration."""
    return (F.col(src) != F.col(dst)) & (F.col(duration) > 0)


def filter_valid_transfers(df: DataFrame) -> DataFrame:
    """Keep ``src_node <> dst_node`` and ``duration_s > 0``; NULL or NaN durations fail."""
    return df.filter(valid_transfer())


def clean_events(raw: DataFrame, keys: Sequence[str] = ("exec_unit_id",)) -> DataFrame:
    """Raw link events to clean events, in the rule order of the gold job."""
    typed = prepare_events(raw)
    return filter_valid_transfers(dedup_events(typed, keys, candidates=complete_keys()))


def reject_reasons(raw: DataFrame, keys: Sequence[str] = ("exec_unit_id",),
                   pos: str = "pos") -> DataFrame:
    """Every raw row with ``pos`` and the first cleaning rule it fails (NULL if kept).

    Reasons: ``missing_key``, ``duplicate_id``, ``self_link``, ``bad_duration``.  The
    surviving position of each id comes from the same ``min(struct)`` as the clean
    table, and rows are matched to it on the unique, evenly spread position.
    """
    typed = prepare_events(raw.withColumn("raw_start_time", F.col("start_time")))
    winners = (dedup_events(typed.drop("raw_start_time"), keys, tiebreak=[pos], candidates=complete_keys())
               .select(pos, F.lit(True).alias("_won")))
    missing = F.col("src_node").isNull() | F.col("dst_node").isNull() | F.col("start_ts").isNull()
    reason = (F.when(missing, "missing_key")
               .when(F.col("_won").isNull(), "duplicate_id")
               .when(F.col("src_node") == F.col("dst_node"), "self_link")
               .when(F.coalesce(F.col("duration_s") <= 0, F.lit(True)), "bad_duration"))
    return typed.join(winners, pos, "left").withColumn("reason", reason).drop("_won")
