"""Raw CSV files stored as lines, turned into clean time-indexed series.

Every file is independent: its first line is its header, its time column is found by
name, and duplicates are judged within the file.  Each line is split on its own, into
as many fields as it has, by built-in functions: quotes protect commas and fields are
trimmed.  Headers are one row per file and are joined to the lines after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattline.functions.times import iso_z, parse_iso_utc
from wattline.operators.joins import bounded_broadcast

# Header names taken as the time column, first present wins; else the first column.
TIME_CANDIDATES = ("timestamp", "time", "datetime", "date", "ts", "Timestamp", "Date", "TIMESTAMP")
# Raw names of the power column, first present wins; it is exposed as ``target``.
TARGET_ALIASES = ("rapl_power_total_watts", "target", "power", "power_w", "pwr")
TARGET_KEPT = "target_original"
WHITE_SPACE = " \t\n\r\f\x0b"
# A code point that Unicode reserves for internal use, so no text contains it.
_FIELD_END = "\ufdd0"
_DECIMAL = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"


def trimmed(c: Column) -> Column:
    """Text without white space at its ends."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def split_fields(line: Column) -> Column:
    """CSV fields of ``line`` as an array of trimmed strings, as many as the line has.

    Text between double quotes keeps its commas; a doubled quote inside stands for one.
    """
    # Splitting at the quotes leaves the quoted stretches at the odd places.
    stretches = F.transform(F.split(line, '"'), lambda part, i: F.when(
        i % 2 == 0, F.translate(part, ",", _FIELD_END)).otherwise(part))

    def unquoted(field: Column) -> Column:
        text = trimmed(field)
        quoted = (F.length(text) > 1) & text.startswith('"') & text.endswith('"')
        inner = F.replace(F.substring(text, F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"'))
        return F.when(quoted, trimmed(inner)).otherwise(text)
    return F.when(F.contains(line, F.lit('"')),
                  F.transform(F.split(F.array_join(stretches, '"'), _FIELD_END), unquoted)) \
        .otherwise(F.transform(F.split(line, ","), trimmed))


def first_present(names: Column, candidates: Sequence[str]) -> Column:
    """1-based position in ``names`` of the first candidate present, else NULL."""
    return F.coalesce(*[F.nullif(F.array_position(names, F.lit(c)), F.lit(0)) for c in candidates])


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per file: header names, time-column position and name, power alias.

    Header names keep their positions, empty ones included, so they line up with the
    fields of the data lines.
    """
    head = lines.filter(F.col("line_no") == 1).select("source_file", split_fields(F.col("line")).alias("header"))
    time_pos = first_present(F.col("header"), TIME_CANDIDATES)
    alias_pos = first_present(F.col("header"), TARGET_ALIASES)
    return head.select(
        "source_file", "header",
        time_pos.isNotNull().alias("has_time_name"),
        F.coalesce(time_pos, F.lit(1)).cast("int").alias("time_pos"),
        F.element_at("header", F.coalesce(time_pos, F.lit(1)).cast("int")).alias("time_name"),
        F.when(alias_pos.isNotNull(), F.element_at("header", alias_pos.cast("int"))).alias("target_name"))


def parse_lines(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """Data lines (line_no > 1) with their file's header, fields, time text and parsed time.

    ``blank`` marks lines empty after trimming.  The header table has one row per file
    and is broadcast only after its size is checked.
    """
    headers = bounded_broadcast(file_headers(lines) if headers is None else headers)
    data = lines.filter(F.col("line_no") > 1).join(headers, "source_file")
    out = data.select("source_file", "line_no", "line", "header", "time_pos", "time_name",
                      "target_name", "has_time_name", (trimmed(F.col("line")) == "").alias("blank"),
                      split_fields(F.col("line")).alias("values"))
    return out.withColumn("time_text", F.when(~F.col("blank"), F.get("values", F.col("time_pos") - 1))) \
              .withColumn("ts", parse_iso_utc("time_text", slash_dates=True))


def fields_map(header: Column, values: Column, skip_pos: Column) -> Column:
    """Map from each header name to its field, leaving out the time column.

    Empty fields are NULL and a short line gives NULL for missing fields; a repeated
    header name keeps its first column.
    """
    entries = F.transform(header, lambda name, i: F.struct(
        name.alias("key"), F.nullif(F.get(values, i), F.lit("")).alias("value"),
        (i + 1).alias("pos")))
    kept = F.filter(entries, lambda e: (e["pos"] != skip_pos)
                    & (F.array_position(header, e["key"]) == e["pos"]))
    return F.map_from_entries(F.transform(kept, lambda e: F.struct(e["key"], e["value"])))


def tidy_lines(parsed: DataFrame) -> DataFrame:
    """Kept lines: parsed time, first line per (file, time), with the fields map.

    The survivor per (file, time) comes from ``min(struct(line_no, ...))``, combined on
    the map side, so a file that repeats one time many times costs one row per mapper.
    """
    timed = parsed.filter(F.col("ts").isNotNull())
    first = timed.groupBy("source_file", "ts").agg(
        F.min(F.struct("line_no", "header", "values", "time_pos", "time_name", "target_name")).alias("_f"))
    return first.select(
        "source_file", F.col("_f.line_no").alias("line_no"), "ts",
        fields_map(F.col("_f.header"), F.col("_f.values"), F.col("_f.time_pos")).alias("fields"),
        F.col("_f.time_name").alias("time_name"), F.col("_f.target_name").alias("target_name"))


def dropped_lines(parsed: DataFrame, kept: DataFrame) -> DataFrame:
    """Data lines not kept, with reason ``blank``, ``bad_time`` or ``duplicate_time``."""
    marked = parsed.join(kept.select("source_file", "line_no", F.lit(True).alias("_kept")),
                         ["source_file", "line_no"], "left")
    reason = (F.when(F.col("blank"), "blank")
               .when(F.col("ts").isNull(), "bad_time")
               .when(F.col("_kept").isNull(), "duplicate_time"))
    return marked.select("source_file", "line_no", reason.alias("reason")).filter(F.col("reason").isNotNull())


def ingest_counts(headers: DataFrame, kept: DataFrame) -> DataFrame:
    """Lines kept per file (0 for a file with none) plus a total row with a NULL file."""
    per_file = kept.groupBy("source_file").agg(F.count(F.lit(1)).alias("n"))
    files = headers.select("source_file").join(per_file, "source_file", "left") \
        .select("source_file", F.coalesce(F.col("n"), F.lit(0)).alias("n"))
    return files.rollup("source_file").agg(F.sum("n").cast("long").alias("n_rows"))


def alias_target(kept: DataFrame) -> DataFrame:
    """Rename the file's power column to ``target`` in ``fields``; ``alias_from`` is the raw name.

    A file may have a ``target`` column beside the power column chosen before it.  A map
    holds a name once, so that column's value stays under ``target_original``.
    """
    name = F.col("target_name")
    # A power column that is also the file's time column is not among the fields.
    renames = (name != "target") & F.map_contains_key("fields", name)
    others = F.map_filter("fields", lambda k, v: (k != name) & (k != TARGET_KEPT))
    renamed = F.map_concat(
        F.transform_keys(others, lambda k, v: F.when(k == "target", TARGET_KEPT).otherwise(k)),
        F.map_filter("fields", lambda k, v: (k == TARGET_KEPT) & ~F.map_contains_key("fields", F.lit("target"))),
        F.create_map(F.lit("target"), F.try_element_at("fields", name)))
    return kept.withColumns({"fields": F.when(renames, renamed).otherwise(F.col("fields")),
                             "alias_from": F.when(renames, name)})


def schema_report(parsed: DataFrame, headers: DataFrame) -> DataFrame:
    """Per-file report: missing columns, type and range problems of ``target``, applied aliases."""
    target_text = F.when(F.col("target_name").isNotNull() & ~F.col("blank"),
                         F.nullif(F.get("values", F.array_position("header", F.col("target_name")).cast("int") - 1),
                                  F.lit("")))
    numeric = target_text.rlike(_DECIMAL)
    issues = parsed.groupBy("source_file").agg(
        F.max(F.when(target_text.isNotNull() & ~numeric, 1).otherwise(0)).alias("_bad_type"),
        F.max(F.when(numeric & (target_text.cast("double") < 0), 1).otherwise(0)).alias("_negative"))
    rep = headers.join(issues, "source_file", "left")
    missing = F.filter(F.array(F.when(~F.col("has_time_name"), F.lit("time")),
                               F.when(F.col("target_name").isNull(), F.lit("target"))),
                       lambda x: x.isNotNull())
    empty = F.array().cast("array<string>")
    dtype = F.when(F.coalesce(F.col("_bad_type"), F.lit(0)) == 1, F.array(F.lit("target"))).otherwise(empty)
    rng = F.when(F.coalesce(F.col("_negative"), F.lit(0)) == 1, F.array(F.lit("target"))).otherwise(empty)
    aliases = F.when(F.col("target_name").isNotNull() & (F.col("target_name") != "target"),
                     F.create_map(F.col("target_name"), F.lit("target"))) \
        .otherwise(F.create_map().cast("map<string,string>"))
    return rep.select(
        "source_file",
        ((F.size(missing) == 0) & (F.size(dtype) == 0) & (F.size(rng) == 0)).alias("ok"),
        missing.alias("missing"), dtype.alias("dtype_issues"), rng.alias("range_issues"),
        aliases.alias("applied_aliases"), F.lit("unknown").alias("schema_version"))


def csv_messages(kept: DataFrame) -> DataFrame:
    """Keyed JSON message per kept line, as the file-to-topic loader sends it.

    Key ``<device>:<metric>``: device is the first non-empty of fields ``device_id``,
    ``NodeID``, else ``unknown-device``; metric is ``metric_type`` if non-empty, else
    ``power_w``.  The value has every header column, the time as UTC ISO text with ``Z``.
    """
    def non_empty(name):
        v = F.element_at("fields", F.lit(name))
        return F.when(F.coalesce(v, F.lit("")) != "", v)
    device = F.coalesce(non_empty("device_id"), non_empty("NodeID"), F.lit("unknown-device"))
    metric = F.coalesce(non_empty("metric_type"), F.lit("power_w"))
    stamp = F.when(F.unix_micros("ts") % 1_000_000 == 0, iso_z("ts")).otherwise(iso_z("ts", micros=True))
    body = F.map_concat(F.create_map(F.col("time_name"), stamp), F.col("fields"))
    return kept.select("source_file", "line_no", F.concat(device, F.lit(":"), metric).alias("key"),
                       F.to_json(body).alias("value"))


# Subsystem, metric and unit of the wide columns a device CSV may carry.
COLUMN_METRICS = {
    "rapl_power_total_watts": ("cpu", "power", "W"),
    "target": ("cpu", "power", "W"),
    "power": ("cpu", "power", "W"),
    "power_w": ("cpu", "power", "W"),
    "pwr": ("cpu", "power", "W"),
    "cpu_util": ("cpu", "utilisation", "%"),
    "cpu_usage_percent": ("cpu", "utilisation", "%"),
    "cpu": ("cpu", "utilisation", "%"),
    "mem_util": ("memory", "utilisation", "%"),
    "memory_used_bytes": ("memory", "used", "bytes"),
    "temperature_c": ("environment", "temperature", "C"),
    "humidity": ("environment", "humidity", "%"),
}


def to_metric_records(kept: DataFrame, specs: dict[str, tuple[str, str, str]] | None = None) -> DataFrame:
    """Wide tidy lines to long metric records, one per numeric field.

    Columns without a known meaning keep their name as metric, with subsystem ``other``
    and no unit.  The node and site come from the file path ``raw/<site>/<node>/...`` and
    are NULL where it is shorter; labels carry the source file, the raw column and the line.  Fields that are not numbers (such as
    a metric-type tag) are not readings and produce no record.
    """
    specs = specs or COLUMN_METRICS
    lookup = F.create_map(*[x for name, (sub, met, unit) in specs.items()
                            for x in (F.lit(name), F.struct(F.lit(sub).alias("subsystem"),
                                                             F.lit(met).alias("metric"),
                                                             F.lit(unit).alias("unit")))])
    parts = F.split(F.col("source_file"), "/")
    exploded = kept.select("source_file", "line_no", "ts", F.explode("fields").alias("column", "text"))
    unlisted = F.struct(F.lit("other").alias("subsystem"), F.col("column").alias("metric"), F.lit(None).cast("string").alias("unit"))
    spec = F.coalesce(F.try_element_at(lookup, F.col("column")), unlisted)
    value = F.when(F.col("text").rlike(_DECIMAL), F.col("text").cast("double"))
    return exploded.filter(value.isNotNull()).select(
        F.try_element_at(parts, F.lit(-3)).alias("site"), F.try_element_at(parts, F.lit(-2)).alias("node_id"),
        spec["subsystem"].alias("subsystem"), spec["metric"].alias("metric"),
        iso_z("ts").alias("ts"), value.alias("value"), spec["unit"].alias("unit"),
        F.create_map(F.lit("source_file"), F.col("source_file"), F.lit("column"), F.col("column"),
                     F.lit("line_no"), F.col("line_no").cast("string")).alias("labels"),
        F.lit("measured").alias("quality"))


def apply_aliases(df: DataFrame, aliases: dict[str, Sequence[str]]) -> DataFrame:
    """Rename raw columns to canonical names: for each canonical name, the first listed
    raw name present is renamed (exact case); the others keep their names."""
    renames = {}
    for canonical, raw_names in aliases.items():
        if canonical in df.columns:
            continue
        first = next((r for r in raw_names if r in df.columns), None)
        if first is not None:
            renames[first] = canonical
    return df.withColumnsRenamed(renames) if renames else df
