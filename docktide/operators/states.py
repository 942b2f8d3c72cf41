"""Classify stations as empty, full or normal at each poll and detect state transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.operators import timeline
from docktide.operators.fact import BIKES, DOCKS
from docktide.operators.joins import join_current

NORMAL = "normal"


def poll_states(raw_status: DataFrame, after: DataFrame | None = None) -> DataFrame:
    """Return the `state` per station and poll, optionally only past the watermarks in `after`."""
    polls = timeline.latest_version(
        raw_status,
        ["ingestion_timestamp", "station_id"],
        ["last_reported", BIKES, DOCKS],
    )
    if after is not None:
        watermarks = after.select(
            "station_id", F.col("ingestion_timestamp").alias("known_until")
        )
        is_new = F.col("ingestion_timestamp") > F.col("known_until")
        polls = join_current(polls, watermarks).filter(
            is_new | F.col("known_until").isNull()
        )
    state = (
        F.when(F.col(BIKES) == 0, "empty")
        .when(F.col(DOCKS) == 0, "full")
        .otherwise(NORMAL)
    )
    return polls.select("station_id", "ingestion_timestamp", state.alias("state"))


def state_changes(
    polls: DataFrame, initial_states: DataFrame | None = None
) -> DataFrame:
    """Return a transition for each `poll_states` row whose state differs from the previous poll's.

    A station starts in its state from `initial_states`, or as normal if it has none.
    """
    polls = polls.withColumn("is_new", F.lit(True))
    if initial_states is not None:
        polls = polls.unionByName(initial_states.withColumn("is_new", F.lit(False)))
    old_state = F.coalesce("previous.state", F.lit(NORMAL))
    has_changed = F.col("is_new") & (F.col("state") != old_state)
    changes = timeline.with_previous(
        polls, ["station_id"], "ingestion_timestamp", ["state"], keep=has_changed
    )
    return changes.select(
        "station_id",
        clock.epoch_to_timestamp("ingestion_timestamp").alias("changed_at"),
        old_state.alias("old_state"),
        F.col("state").alias("new_state"),
    )
