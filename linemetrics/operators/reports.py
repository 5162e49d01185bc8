"""Standard KPI reports built from events and the hourly summary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import produced_units
from linemetrics.functions.exact import mean, percentage
from linemetrics.operators.events import filter_stoppages
from linemetrics.schemas import (
    MACHINE_KEYS,
    MACHINE_HOUR_KEYS,
    PERCENT_COLUMNS,
    STORED_PERCENT,
)


def sort_by_measure_desc(df: DataFrame, measure: str, *tiebreakers: str) -> DataFrame:
    """Sort by ``measure`` descending with nulls first, then by ``tiebreakers`` ascending."""
    return df.orderBy(F.desc_nulls_first(measure), *tiebreakers)


def line_defect_rate(events: DataFrame) -> DataFrame:
    """Compute output and defect rate per line over all events. The rate is null without output."""
    return events.groupBy("line_id").agg(
        F.count("*").alias("total_cycles"),
        F.sum("good_units").alias("total_good_units"),
        F.sum("defect_units").alias("total_defect_units"),
        percentage(F.sum("defect_units"), F.sum(produced_units())).alias(
            "defect_rate_pct"
        ),
    )


def machine_totals(events: DataFrame) -> DataFrame:
    """Return the event count and unit totals for each machine."""
    return events.groupBy(*MACHINE_KEYS).agg(
        F.count("*").alias("event_count"),
        F.sum("good_units").alias("good"),
        F.sum("defect_units").alias("defect"),
    )


def stoppage_losses(enriched: DataFrame) -> DataFrame:
    """Aggregate incident count and lost time per machine and stoppage type."""
    return (
        filter_stoppages(enriched)
        .groupBy(*MACHINE_KEYS, "status_name", "category")
        .agg(
            F.count("*").alias("incident_count"),
            F.sum("cycle_time_sec").alias("total_lost_time_seconds"),
        )
    )


def downtime_loss(enriched: DataFrame) -> DataFrame:
    """Return :func:`stoppage_losses` sorted by lost time, descending."""
    return sort_by_measure_desc(
        stoppage_losses(enriched), "total_lost_time_seconds", *MACHINE_KEYS
    )


def line_benchmark(summary: DataFrame) -> DataFrame:
    """Rank lines by mean hourly OEE, highest first. All machine-hours are weighted equally."""
    mean_exprs = (
        mean(name).cast(STORED_PERCENT).alias(f"avg_{name.removesuffix('_pct')}")
        for name in PERCENT_COLUMNS
    )
    line_stats = summary.groupBy("line_id").agg(
        F.sum("total_produced_units").alias("total_units"), *mean_exprs
    )
    return sort_by_measure_desc(line_stats, "avg_oee", "line_id")


def summary_listing(summary: DataFrame) -> DataFrame:
    """Return hourly output and percentages with their stored column names, latest hour first."""
    listing = summary.select(
        *MACHINE_HOUR_KEYS, "total_produced_units", *PERCENT_COLUMNS
    )
    return sort_by_measure_desc(listing, *MACHINE_HOUR_KEYS)


def hourly_report(summary: DataFrame) -> DataFrame:
    """Return the summary formatted by :func:`format_report_rows`, latest hour first."""
    return format_report_rows(sort_by_measure_desc(summary, *MACHINE_HOUR_KEYS))


def format_report_rows(summary: DataFrame) -> DataFrame:
    """Format hourly summary rows for the production report."""
    # Avoid date_format: it applies the session time zone and its DST shifts to a timestamp_ntz.
    hour_label = F.substring_index(F.col("hour_bucket").cast("string"), ":", 2)
    return summary.select(
        hour_label.alias("hour"),
        *MACHINE_KEYS,
        F.col("total_produced_units").alias("produced"),
        F.col("total_good_units").alias("good"),
        F.col("total_defect_units").alias("defect"),
        F.col("availability_pct").alias("avail_pct"),
        F.col("performance_pct").alias("perf_pct"),
        F.col("quality_pct").alias("qual_pct"),
        "oee_pct",
    )


def oee_trend(summary: DataFrame) -> DataFrame:
    """Return :func:`trend_points`, latest hour first."""
    return trend_points(sort_by_measure_desc(summary, *MACHINE_HOUR_KEYS))


def trend_points(summary: DataFrame) -> DataFrame:
    """Select each machine's OEE time series for charting."""
    return summary.select(
        *MACHINE_HOUR_KEYS,
        *PERCENT_COLUMNS,
        "total_good_units",
        "total_defect_units",
        "unplanned_downtime_sec",
    )
