"""Per-link time-series features over gold windows.

A series is one link's rows ordered by ``window_start_ts`` then ``date``.  Frames
count rows, not time, and gaps are not filled.  All window functions share one
partitioning (the link) and one ordering, so Spark plans a single exchange and a
single sort for every lag and rolling statistic.  A link's series is bounded by its
time span over the window width (about 290 rows a day for five-minute windows), so
one task per link holds it comfortably whatever the event volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.times import utc_hour, utc_month, utc_weekday
from wattline.schemas import LINK_KEYS, TARGETS

SERIES_ORDER = ("window_start_ts", "date")
KPI_KEY_NAMES = ("site", "node", "src_node")
KPI_TIME_NAMES = ("window_start_ts", "timestamp", "ts")


def series_window(keys: Sequence[str] = LINK_KEYS, order: Sequence[str] = SERIES_ORDER):
    """``Window.partitionBy(keys).orderBy(order)``; a key is required, never a global window."""
    return Window.partitionBy(*keys).orderBy(*order)


def lag_columns(targets: Sequence[str], max_lag: int, keys=LINK_KEYS,
                order=SERIES_ORDER) -> dict[str, Column]:
    """``<t>_lag_k`` for k = 1..max_lag, NULL at the start of a series."""
    w = series_window(keys, order)
    return {f"{t}_lag_{k}": F.lag(t, k).over(w) for t in targets for k in range(1, max_lag + 1)}


def rolling_columns(targets: Sequence[str], n: int, keys=LINK_KEYS, order=SERIES_ORDER,
                    causal: bool = False) -> dict[str, Column]:
    """``<t>_roll_mean`` and ``<t>_roll_std`` (sample) over the last ``n`` rows.

    The frame ends at the current row, or with ``causal`` at the previous one so the
    statistic does not see the value it is used to predict.  NULLs are skipped; the
    deviation needs two values.  Nothing is added when ``n <= 0``.
    """
    if n <= 0:
        return {}
    end = -1 if causal else 0
    frame = series_window(keys, order).rowsBetween(end - n + 1, end)
    cols = {}
    for t in targets:
        cols[f"{t}_roll_mean"] = F.avg(t).over(frame)
        cols[f"{t}_roll_std"] = F.stddev_samp(t).over(frame)
    return cols


def add_lags_and_rolling(df: DataFrame, keys: Sequence[str] = LINK_KEYS,
                         targets: Sequence[str] = TARGETS, max_lag: int = 12, rolling: int = 12,
                         causal: bool = False, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Lags then rolling mean and deviation per target, in the feature-table column order."""
    lags = lag_columns(targets, max_lag, keys, order)
    rolls = rolling_columns(targets, rolling, keys, order, causal)
    cols = []
    for t in targets:
        cols += [lags[f"{t}_lag_{k}"].alias(f"{t}_lag_{k}") for k in range(1, max_lag + 1)]
        if rolls:
            cols += [rolls[f"{t}_roll_mean"].alias(f"{t}_roll_mean"),
                     rolls[f"{t}_roll_std"].alias(f"{t}_roll_std")]
    return df.select("*", *cols)


def add_calendar(df: DataFrame, ts: str = "window_start_ts") -> DataFrame:
    """UTC ``hour``, ``dow`` (Monday = 0) and ``month`` of ``ts``."""
    return df.withColumns({"hour": utc_hour(ts), "dow": utc_weekday(ts), "month": utc_month(ts)})


def join_kpis(df: DataFrame, kpis: DataFrame | None = None, key: str = "src_node",
              time: str = "window_start_ts") -> DataFrame:
    """Left-join site indicators on the source node and the exact window start.

    The KPI key is its first column named ``site``, ``node`` or ``src_node`` and its
    time the first of ``window_start_ts``, ``timestamp``, ``ts``; other KPI columns
    whose names clash with ``df`` get a ``_kpi`` suffix.  Without a table, key or time
    the frame is returned unchanged.  Repeated KPI keys repeat the row.  The join is
    an equi-join on (node, time), so AQE picks broadcast or sort-merge by measured size
    and a hot site spreads over its many distinct times.
    """
    if kpis is None:
        return df
    kpi_key = next((c for c in KPI_KEY_NAMES if c in kpis.columns), None)
    kpi_time = next((c for c in KPI_TIME_NAMES if c in kpis.columns), None)
    if kpi_key is None or kpi_time is None:
        return df
    renamed = [F.col(kpi_key).alias(key), F.col(kpi_time).cast("timestamp").alias(time)]
    added = []
    for c in kpis.columns:
        if c in (kpi_key, kpi_time):
            continue
        added.append(f"{c}_kpi" if c in df.columns else c)
        renamed.append(F.col(c).alias(added[-1]))
    return df.join(kpis.select(*renamed), [key, time], "left").select(*df.columns, *added)


def split_bounds(n: Column, train: float = 0.7, val: float = 0.1) -> tuple[Column, Column]:
    """Last train row ``a`` and last validation row ``b`` for a series of ``n`` rows.

    ``a = max(1, floor(n * train))`` and ``b = min(max(a, floor(n * (train + val))),
    max(n - 1, 1))``, in binary floating point: ``0.7 + 0.1`` is just under 0.8, so ten
    rows split 7/0/3.
    """
    a = F.greatest(F.lit(1), F.floor(n.cast("double") * F.lit(float(train))))
    b = F.least(F.greatest(a, F.floor(n.cast("double") * F.lit(float(train + val)))),
                F.greatest(n - 1, F.lit(1)))
    return a, b


def assign_splits(df: DataFrame, keys: Sequence[str] = LINK_KEYS, train: float = 0.7,
                  val: float = 0.1, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Label each series' rows ``train``, ``val`` or ``test`` in time order."""
    w = Window.partitionBy(*keys)
    r = F.row_number().over(w.orderBy(*order))
    n = F.count(F.lit(1)).over(w)
    a, b = split_bounds(n, train, val)
    label = F.when(r <= a, "train").when(r <= b, "val").otherwise("test")
    return df.withColumn("split", label)


def sequence_samples(df: DataFrame, targets: Sequence[str] = TARGETS, seq_len: int = 24,
                     keys: Sequence[str] = LINK_KEYS, order: Sequence[str] = SERIES_ORDER,
                     split: str = "split") -> DataFrame:
    """Sliding histories of ``seq_len`` values with the next value as label.

    Within each link and split, a row with at least ``seq_len`` earlier rows yields one
    sample per target: the target over those rows, oldest first, and its own value.
    Samples holding a NULL are dropped.  Lags over one window spec keep this a single
    sort per (link, split).
    """
    w = series_window([*keys, split], order)
    histories = {f"_h_{i}": F.array(*[F.lag(t, k).over(w) for k in range(seq_len, 0, -1)])
                 for i, t in enumerate(targets)}
    with_history = df.select(*keys, split, *order, *targets,
                             *[c.alias(name) for name, c in histories.items()])
    per_target = [F.struct(F.lit(t).alias("target"), F.col(f"_h_{i}").alias("history"),
                           F.col(t).alias("label")) for i, t in enumerate(targets)]
    stacked = with_history.select(*keys, split, *order, F.inline(F.array(*per_target)))
    complete = (F.col("label").isNotNull() & (F.size("history") == seq_len)
                & F.forall("history", lambda x: x.isNotNull()))
    return stacked.filter(complete).select(*keys, "target", split, "date", "window_start_ts",
                                           *[c for c in order if c not in ("date", "window_start_ts")],
                                           "history", "label")


def latest_window(df: DataFrame, cols: Sequence[str] = TARGETS, seq_len: int = 24,
                  keys: Sequence[str] = LINK_KEYS, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """The last ``min(seq_len, n)`` timesteps of each series as a steps-by-features matrix.

    NULL values stay in their steps.  Only ``seq_len`` rows per series reach the
    grouped array, so its size is bounded by the parameter.
    """
    desc = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in order])
    recent = df.withColumn("_rank", F.row_number().over(desc)).filter(F.col("_rank") <= seq_len)
    step = F.struct(*[F.col(c) for c in order], F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    grouped = recent.groupBy(*keys).agg(F.sort_array(F.collect_list(step)).alias("_steps"),
                                        F.max(order[0]).alias(f"last_{order[0]}"))
    return grouped.select(*keys, f"last_{order[0]}", F.size("_steps").cast("int").alias("n_steps"),
                          F.transform("_steps", lambda s: s["v"]).alias("window"))


def select_split(df: DataFrame, *names: str, split: str = "split") -> DataFrame:
    """Rows of the named splits (``train``, ``val``, ``test``)."""
    return df.filter(F.col(split).isin(list(names)))


def sort_series(df: DataFrame, keys: Sequence[str] = LINK_KEYS, order: Sequence[str] = SERIES_ORDER) -> DataFrame:
    """Rows clustered by series and ordered by time within it (no global sort).

    With no keys the whole frame is ordered by time, which is a range-partitioned sort.
    """
    if not keys:
        return df.orderBy(*order)
    return df.repartition(*keys).sortWithinPartitions(*keys, *order)
