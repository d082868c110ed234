"""Table views of changelogs and of the node dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattline.functions.naming import country_code, region_code, slug, source_type_code


def latest_per_key(changes: DataFrame, key: str = "device_id",
                   order: Sequence[str] = ("changed_at", "change_offset"),
                   value: str = "attributes") -> DataFrame:
    """Current state of a compacted changelog: the latest change per key, deletions removed.

    The latest change has the largest ``order`` tuple; a NULL ``value`` deletes the key.
    ``n_changes`` counts every change of the key.  ``max(struct)`` is combined on the
    map side, so a key with a long history costs one row per mapper in the shuffle.
    """
    latest = changes.groupBy(key).agg(
        F.max(F.struct(*order, value)).alias("_l"), F.count(F.lit(1)).alias("n_changes"))
    return (latest.filter(F.col(f"_l.{value}").isNotNull())
            .select(key, *[F.col(f"_l.{c}").alias(c) for c in order],
                    F.col(f"_l.{value}").alias(value), "n_changes"))


def node_identity(nodes: DataFrame) -> DataFrame:
    """Site slug, country code, region code, site code and a structured node id per node.

    ``nn`` numbers nodes from 1 within each source type (NULL is its own group) by
    registration time, then node id; nodes without a registration time come last.
    The node table is a bounded dimension, so the numbering window holds one source
    type's nodes in a task.
    """
    cc = country_code("Country")
    rc = region_code("Region")
    nn = F.row_number().over(Window.partitionBy("SourceType").orderBy(F.col("registered_at").asc_nulls_last(),
                                                                     "node_id"))
    site_code = F.when(cc.isNotNull(), F.concat(cc, F.lit("-"), rc))
    new_id = F.when(cc.isNotNull(), F.concat(cc, F.lit("-"), rc, F.lit("-"),
                                              source_type_code("SourceType"),
                                              F.format_string("%02d", nn)))
    return nodes.select(
        "node_id",
        F.coalesce(slug("Region"), F.lit("")).alias("site_slug"),
        cc.alias("country_code"), rc.alias("region_code"),
        site_code.alias("site_code"), new_id.alias("new_node_id"))
