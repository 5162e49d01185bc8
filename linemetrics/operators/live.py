"""Live views of the latest events and each machine's current state.

"Latest" always means the highest ``event_id``, which reflects arrival order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import has_defects, is_breakdown
from linemetrics.functions.text import fill
from linemetrics.operators.events import EVENT_VIEW_COLUMNS, enrich
from linemetrics.schemas import EVENT_SCHEMA, MACHINE_KEYS


def high_water_mark(events: DataFrame) -> DataFrame:
    """Return one row with the maximum event id as ``last_event_id`` (0 if there are no events)."""
    return events.agg(F.coalesce(F.max("event_id"), F.lit(0)).alias("last_event_id"))


def _top_n_by_id(enriched: DataFrame, sort_order: Column, limit: int) -> DataFrame:
    """Return the first ``limit`` events by ``sort_order``, which must sort on ``event_id``.

    The id range is computed from the id column alone. Filtering on that range then prunes nearly
    every file when the remaining columns are read.
    """
    top_ids = enriched.select("event_id").orderBy(sort_order).limit(limit)
    min_id, max_id = top_ids.agg(F.min("event_id"), F.max("event_id")).first()
    return (
        enriched.where(F.col("event_id").between(min_id, max_id))
        .orderBy(sort_order)
        .limit(limit)
    )


def recent_events(enriched: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest events across all machines, newest first."""
    return _top_n_by_id(enriched, F.desc("event_id"), limit).select(*EVENT_VIEW_COLUMNS)


def event_page(enriched: DataFrame, cursor: int, size: int = 50) -> DataFrame:
    """Return the next page of events after the id ``cursor``, oldest first."""
    after_cursor = enriched.where(F.col("event_id") > cursor)
    return _top_n_by_id(after_cursor, F.asc("event_id"), size).select(
        *EVENT_VIEW_COLUMNS, "status_code"
    )


def latest_per_machine(events: DataFrame, statuses: DataFrame) -> DataFrame:
    """Return each machine's latest event among those with a known status.

    Ids are unique, so ``max_by`` can be applied to each column independently. Joining the status
    text afterwards keeps all aggregated columns fixed-width, so Spark can use a hash aggregate
    instead of a sort aggregate.
    """
    value_columns = (name for name in EVENT_SCHEMA.names if name not in MACHINE_KEYS)
    agg_exprs = (F.max_by(name, "event_id").alias(name) for name in value_columns)
    latest_events = enrich(events, statuses).groupBy(*MACHINE_KEYS).agg(*agg_exprs)
    return enrich(latest_events, statuses).select(*EVENT_VIEW_COLUMNS)


def dashboard_events(enriched: DataFrame) -> DataFrame:
    """Return the events that are either their machine's latest or among the latest overall."""
    latest_ids = enriched.groupBy(*MACHINE_KEYS).agg(
        F.max("event_id").alias("event_id")
    )
    event_ids = latest_ids.select("event_id").union(
        recent_events(enriched).select("event_id")
    )
    return enriched.join(event_ids, "event_id", "left_semi")


def health_cards(latest_events: DataFrame) -> DataFrame:
    """Build each machine's dashboard card from its latest event."""
    color = (
        F.when(is_breakdown(), "red").when(has_defects(), "orange").otherwise("green")
    )
    delta = F.when(has_defects(), fill("-{defect_units} Defect")).otherwise(
        fill("+{good_units} Good")
    )
    return latest_events.select(
        *MACHINE_KEYS,
        "event_id",
        fill("{line_id} | {machine_id}").alias("label"),
        "status_name",
        "category",
        color.alias("status_color"),
        delta.alias("delta"),
        F.concat(F.round("cycle_time_sec", 1).cast("string"), F.lit("s")).alias(
            "cycle_text"
        ),
    )
