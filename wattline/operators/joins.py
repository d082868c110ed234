"""Join helpers: broadcasts of a checked size, and joins to the latest earlier row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Size up to which a dimension is shipped to every task, in bytes.
BROADCAST_MAX_BYTES = 256 << 20


def stored_bytes(df: DataFrame) -> int:
    """A rough upper bound of the size of ``df`` in memory: its JSON text and 16 bytes a value."""
    text = F.octet_length(F.to_json(F.struct(*df.columns)))
    return df.agg(F.sum(text + F.lit(16 * len(df.columns))).alias("size")).first()["size"] or 0


def bounded_broadcast(dim: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """``broadcast(dim)`` when it takes at most ``max_bytes``, else ``dim`` unchanged.

    Past the bound the join is left to the planner (sort-merge, or a broadcast AQE
    chooses from measured sizes), so a dimension that grows never overloads executors.
    Measuring a dimension is cheap next to the fact table it joins.
    """
    return F.broadcast(dim) if stored_bytes(dim) <= max_bytes else dim


#: Part of a history that is worked through in one piece, in microseconds: a day.
ASOF_SLICE = 86_400_000_000


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, name: str, slice_micros: int = ASOF_SLICE) -> DataFrame:
    """``left`` with ``name``: the latest row of ``right`` with the same keys at or before its ``time``.

    ``name`` is a struct of the time and the other columns of ``right``, in their order; NULL
    where nothing is early enough.  Of rows at one time the greatest struct counts.  NULL
    keys match each other; rows of ``left`` without a time get NULL.

    There is no range join: both tables are put in one order by key and time, and each row
    takes the last state before it.  Histories are cut into slices of time, so a key with
    very many rows is spread over tasks.  What held at the start of a slice comes from the
    last states of the earlier ones, of which there is one for each key and slice.
    """
    others = [c for c in right.columns if c not in (*keys, time)]
    cut = F.floor(F.unix_micros(time) / F.lit(slice_micros)).alias("_slice")
    states = right.filter(F.col(time).isNotNull()).select(*keys, time, cut, F.struct(time, *others).alias("_state"))
    rows = left.select(*keys, time, cut, F.struct(*left.columns).alias("_row"))
    part = [*keys, "_slice"]
    # States come before the rows of the same moment.
    inside = Window.partitionBy(*part).orderBy(time, F.col("_row").isNotNull(), "_state").rowsBetween(Window.unboundedPreceding, 0)
    both = states.withColumn("_row", F.lit(None).cast(rows.schema["_row"].dataType)).unionByName(rows, allowMissingColumns=True)
    found = both.withColumn("_own", F.last("_state", ignorenulls=True).over(inside)).filter(F.col("_row").isNotNull())

    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = states.groupBy(*part).agg(F.max("_state").alias("_end"))
    slices = ends.unionByName(rows.select(*part).distinct(), allowMissingColumns=True).groupBy(*part).agg(F.max("_end").alias("_end"))
    carried = slices.withColumn("_before", F.last("_end", ignorenulls=True).over(earlier)).select(*[F.col(c).alias(f"_{c}_of") for c in part], "_before")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}_of")) for c in part]
    known = F.when(F.col(f"_row.{time}").isNotNull(), F.coalesce("_own", "_before"))
    return found.join(carried, same, "left").select("_row.*", known.alias(name))
