"""Lookup table that maps aliases to canonical categories."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skuloom.schemas import INPUT_TABLES

# Canonical laboratory product categories and their lowercase Polish and English aliases.
LABORATORY_CATEGORIES = {
    "Izolacja kwasów nukleinowych": (
        "izolacja dna",
        "izolacja kwasow nukleinowych",
        "nucleic acid isolation",
        "izolacja dna/rna",
    ),
    "Odczynniki PCR": (
        "pcr reagents",
        "pcr - odczynniki",
        "odczynniki pcr",
        "odczynniki do pcr",
    ),
    "Odczynniki chemiczne": (
        "chemia laboratoryjna",
        "odczynniki chemiczne",
        "chemicals",
        "odczynniki",
    ),
    "Plastik laboratoryjny": (
        "laboratory plasticware",
        "plastik laboratoryjny",
        "plastiki lab.",
        "sprzet jednorazowy",
    ),
    "Aparatura pomiarowa": (
        "aparatura pomiarowa",
        "measuring equipment",
        "pomiary",
        "sprzet pomiarowy",
    ),
}


def build_alias_table(
    spark: SparkSession, categories: Mapping[str, Sequence[str]] = LABORATORY_CATEGORIES
) -> DataFrame:
    """Build an ``(alias, category)`` lookup table for teams that do not maintain their own."""
    alias_map = {
        alias.strip().lower(): category
        for category, aliases in categories.items()
        for alias in aliases
    }
    columns = [
        pa.array(list(values), pa.string())
        for values in (alias_map, alias_map.values())
    ]
    return spark.createDataFrame(
        pa.table(columns, ["alias", "category"]), INPUT_TABLES["category_aliases"]
    )
