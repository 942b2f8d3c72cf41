"""Helpers for the labels that identify a metric series."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName


def label(name: str, labels: ColumnOrName = "labels") -> Column:
    """Return the value of a label, or null if it is missing."""
    return F.try_element_at(labels, F.lit(name))


def series_name(labels: ColumnOrName = "labels", without: str | None = None) -> Column:
    """Serialize labels as comma-separated `name=value` pairs, sorted by name.

    Maps are not comparable and collectors send labels in arbitrary order, so this string serves
    as the grouping and join key for a series. `without` excludes one label.
    """
    entries = F.sort_array(F.map_entries(labels))
    if without is not None:
        entries = F.filter(entries, lambda entry: entry["key"] != without)
    pairs = F.transform(
        entries, lambda entry: F.concat(entry["key"], F.lit("="), entry["value"])
    )
    return F.array_join(pairs, ",")
