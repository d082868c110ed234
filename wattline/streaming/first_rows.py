"""Ordered deduplication of streams: of rows with one id, the first in table order stays.

Within a micro-batch rows arrive in the order in which the shuffle delivers them, so
``dropDuplicates`` may keep a later one.  Here every row carries its address in the table,
and keyed state, which needs the RocksDB state store, remembers the ids of earlier batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor

from wattline.session import ship_package

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: Groups of ids; a group's rows of one micro-batch are worked through in one call.
GROUPS = 256


class FirstRows(StatefulProcessor):
    """Passes on the first row of every id that no earlier batch had."""

    def __init__(self, key: str, address: Sequence[str]):
        self.key, self.address = key, list(address)

    def init(self, handle) -> None:
        self.seen = handle.getMapState("seen", "id string", "present boolean")

    def handleInputRows(self, key, rows, timerValues):
        first = None
        for part in rows:
            known = part if first is None else pd.concat([first, part])
            first = known.sort_values(self.address, kind="stable").drop_duplicates(self.key)
        if first is not None:
            any_seen = self.seen.exists()
            new = [not (any_seen and self.seen.containsKey((value,))) for value in first[self.key]]
            first = first[new]
            for value in first[self.key]:
                self.seen.updateValue((value,), (True,))
            yield first.drop(columns="id_group")

    def close(self) -> None:
        pass


def first_rows(events: DataFrame, key: str, address: Sequence[str], time: str) -> DataFrame:
    """The stream ``events`` with one row for each ``key``: the first by ``address``.

    Batches have to come in table order, as a file source delivers them.  ``time`` is the
    column with the watermark; it keeps it.  State is one short entry for each id, kept for
    good, so that an id seen again long after is still a repeat.
    """
    ship_package(events.sparkSession)
    grouped = events.withColumn("id_group", F.pmod(F.xxhash64(key), F.lit(GROUPS)).cast("int"))
    return grouped.groupBy("id_group").transformWithStateInPandas(
        FirstRows(key, address), outputStructType=events.schema, outputMode="Append", timeMode="EventTime", eventTimeColumnName=time)
