"""Load ID helpers. Micro-batches use `<stream>-<batch_id>`; any other ID is a standalone load."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from docktide.functions import ColumnOrName, as_column
from docktide.sources.table import BULK_LOAD

_NO_BATCH_NUMBER = -1


def position(load_id: str) -> tuple[str, int]:
    """Parse a load ID into its stream name and batch ID."""
    stream, _, batch_id = load_id.rpartition("-")
    return (
        (stream, int(batch_id)) if batch_id.isdigit() else (load_id, _NO_BATCH_NUMBER)
    )


def latest(load_ids: Iterable[str]) -> dict[str, int]:
    """Return the latest batch ID for each stream."""
    return dict(sorted(map(position, load_ids)))


def is_after(load_id: str, high_water_marks: dict[str, int]) -> bool:
    """Return whether a load is past its stream's high-water mark, as computed by `latest`."""
    stream, batch_id = position(load_id)
    return stream not in high_water_marks or batch_id > high_water_marks[stream]


def compacted_load_id(
    load_ids: Iterable[str], load_id: ColumnOrName = "load_id"
) -> Column:
    """Map load IDs to `BULK_LOAD`, preserving each stream's latest batch for idempotent retries."""
    latest_ids = [
        f"{stream}-{n}"
        for stream, n in latest(load_ids).items()
        if n != _NO_BATCH_NUMBER
    ]
    return F.when(as_column(load_id).isin(latest_ids), as_column(load_id)).otherwise(
        BULK_LOAD
    )
