"""Site slugs, country and region codes and node identifiers as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Country names with a fixed two-letter code; other countries use their first two letters.
COUNTRY_CODES = {
    "Netherlands": "NL",
    "Italy": "IT",
    "Hungary": "HU",
    "Spain": "ES",
    "France": "FR",
    "Germany": "DE",
}

# Node-id type part for each source type; anything else counts as an edge device.
SOURCE_TYPE_CODES = {
    "IoT": "EDGE",
    "Network": "NET",
    "Cloud": "CLD",
    "Grid": "GRID",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def slug(c) -> Column:
    """Lower-case, each run outside ``a-z0-9`` replaced by ``-``, outer hyphens removed."""
    lowered = F.regexp_replace(F.lower(_col(c)), "[^a-z0-9]+", "-")
    return F.regexp_replace(lowered, "^-+|-+$", "")


def country_code(c) -> Column:
    """Two-letter country code: a fixed table, else the first two letters upper-cased."""
    name = _col(c)
    mapping = F.create_map(*[F.lit(x) for kv in COUNTRY_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, name), F.upper(F.substring(name, 1, 2)))


def region_code(c) -> Column:
    """Upper-cased region with only ``A-Z0-9`` kept, first four characters, ``REGN`` if empty."""
    kept = F.substring(F.regexp_replace(F.upper(_col(c)), "[^A-Z0-9]", ""), 1, 4)
    return F.when(F.coalesce(F.length(kept), F.lit(0)) == 0, F.lit("REGN")).otherwise(kept)


def source_type_code(c) -> Column:
    """EDGE, NET, CLD or GRID for a source type; EDGE for anything else."""
    mapping = F.create_map(*[F.lit(x) for kv in SOURCE_TYPE_CODES.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, _col(c)), F.lit("EDGE"))
