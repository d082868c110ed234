"""Which parts of a day a device reported in, as bit maps that can be merged.

A day has 480 slots of three minutes.  Eight words of 60 bits hold one bit for each, so a
device and day take 64 bytes however many readings there are, repeated readings change
nothing, and maps of parts of the data are merged by a bitwise or.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.times import utc_date

SLOTS = 480
SLOT_MINUTES = 3
BITS = 60
WORDS = [f"slots_{i}" for i in range(SLOTS // BITS)]


def slot_maps(readings: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Per key and UTC date the slots with a reading, as ``WORDS``, and ``last_seen_ts``."""
    minute = F.pmod(F.floor(F.unix_micros(ts) / F.lit(60_000_000)), F.lit(24 * 60))
    slot = F.floor(minute / F.lit(SLOT_MINUTES)).cast("int")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_slot") % BITS)
    words = [F.bit_or(F.when(F.floor(F.col("_slot") / BITS) == i, bit).otherwise(F.lit(0).cast("long"))).alias(w) for i, w in enumerate(WORDS)]
    return readings.withColumn("_slot", slot).groupBy(*keys, utc_date(ts).alias("date")).agg(*words, F.max(ts).alias("last_seen_ts"))


def merged_maps(maps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Maps of several parts of the data, such as daily loads, as one per key and date."""
    return maps.groupBy(*keys, "date").agg(*[F.bit_or(w).alias(w) for w in WORDS], F.max("last_seen_ts").alias("last_seen_ts"))


def slots_seen() -> Column:
    """Number of slots with a reading; none where there is no map."""
    return sum((F.coalesce(F.bit_count(w), F.lit(0)) for w in WORDS), F.lit(0)).cast("int")


def longest_silence() -> Column:
    """Minutes of the longest run of slots without a reading, inside the day."""
    bits = F.concat(*[F.reverse(F.lpad(F.bin(F.coalesce(F.col(w), F.lit(0))), BITS, "0")) for w in WORDS])
    return (F.array_max(F.transform(F.split(bits, "1"), F.length)) * SLOT_MINUTES).cast("int")


def daily_availability(maps: DataFrame, nodes: DataFrame) -> DataFrame:
    """One row per node and per date of ``maps`` (keyed by ``node_id``), silent nodes included.

    The dates are few, at most one for each day of the data's span; they are listed on
    the driver.
    """
    dates = [r.date for r in maps.select("date").distinct().orderBy("date").collect()]
    days = nodes.select("node_id").distinct().withColumn("date", F.explode(F.lit(dates) if dates else F.array().cast("array<date>")))
    return days.join(maps, ["node_id", "date"], "left").select(
        "node_id", "date", slots_seen().alias("slots_seen"), (slots_seen() / F.lit(SLOTS)).alias("availability"),
        longest_silence().alias("longest_silence_min"), "last_seen_ts")
