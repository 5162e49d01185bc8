"""Weibull lifetime distributions: shape > 1 indicates wear-out, shape = 1 random failures."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.functions.events import is_breakdown, is_running
from linemetrics.models.fitting import iterate_until_converged
from linemetrics.operators.events import machine_timelines
from linemetrics.operators.scans import RunningSum
from linemetrics.schemas import MACHINE_KEYS
from linemetrics.session import checkpoint_dataframe

# Newton's method converges quadratically, so a step this small leaves only rounding error.
_CONVERGENCE_TOLERANCE = 1e-7


def machine_lifetimes(valid_events: DataFrame) -> DataFrame:
    """Return the running time from each breakdown to the next (``failed``) or the end of data."""
    breakdown_flag = is_breakdown().cast("int")
    timelines = machine_timelines(valid_events.where(is_running() | is_breakdown()))
    lifetimes = (
        timelines.scan(breakdowns=RunningSum(breakdown_flag))
        .rows.groupBy(
            *MACHINE_KEYS, (F.col("breakdowns") - breakdown_flag).alias("life_no")
        )
        .agg(
            F.sum(F.when(is_running(), F.col("cycle_time_sec"))).alias("life_sec"),
            F.max(is_breakdown()).alias("failed"),
        )
    )
    return lifetimes.where((F.col("life_no") > 0) & (F.col("life_sec") > 0))


def _initial_estimates(lifetimes: DataFrame) -> DataFrame:
    log_failure_time = F.when(F.col("failed"), F.col("log_life"))
    lifetime_stats = lifetimes.groupBy("machine_id").agg(
        F.count_if("failed").alias("failures"),
        F.count_if(~F.col("failed")).alias("censored"),
        F.max("log_life").alias("longest"),
        F.avg(log_failure_time).alias("failure_mean"),
        F.stddev_pop(log_failure_time).alias("spread"),
        (F.min(log_failure_time) < F.max(log_failure_time)).alias("varies"),
    )
    initial_values = {
        "shape": math.pi / math.sqrt(6) / F.col("spread"),
        "low": F.lit(0.0),
        "high": F.lit(math.inf),
    }
    return (
        lifetime_stats.where("varies")
        .withColumns(initial_values)
        .drop("spread", "varies")
    )


def fit_weibull(lifetimes: DataFrame) -> DataFrame:
    """Fit maximum-likelihood shape and scale per ``machine_id``, accounting for right censoring.

    The scale is derived from the shape, which is the unique root of an increasing function of three
    sums over the lifetimes. Each bracketed Newton step is a single aggregation.
    """
    lifetimes = checkpoint_dataframe(
        lifetimes.select("machine_id", "failed", F.log("life_sec").alias("log_life"))
    )
    constant_columns = ["machine_id", "failures", "censored", "longest", "failure_mean"]
    shape = F.col("shape")
    max_log_life = F.col("longest")

    # Normalize by the longest lifetime so that exponentiation cannot overflow.
    log_ratio = F.col("log_life") - max_log_life
    weight = F.exp(shape * log_ratio)
    aggregates = [
        F.sum(weight).alias("weight"),
        (F.sum(weight * log_ratio) / F.sum(weight)).alias("mean"),
        (F.sum(weight * log_ratio * log_ratio) / F.sum(weight)).alias("mean_square"),
    ]
    residual = F.col("mean") + (max_log_life - F.col("failure_mean")) - 1 / shape
    derivative = F.col("mean_square") - F.col("mean") ** 2 + 1 / shape**2
    step_columns = {
        "newton": shape - residual / derivative,
        "low": F.when(residual < 0, shape).otherwise(F.col("low")),
        "high": F.when(residual > 0, shape).otherwise(F.col("high")),
    }
    newton_shape, low, high = map(F.col, step_columns)
    log_weight = F.log("weight") + (newton_shape - shape) * F.col("mean")
    update_columns = [
        F.when(newton_shape.between(low, high), newton_shape)
        .otherwise((low + high) / 2)
        .alias("shape"),
        F.exp(max_log_life + (log_weight - F.log("failures")) / newton_shape).alias(
            "scale_sec"
        ),
        (F.abs(newton_shape - shape) <= _CONVERGENCE_TOLERANCE * shape).alias(
            "is_settled"
        ),
    ]

    def update_estimates(estimates: DataFrame) -> DataFrame:
        grouped = lifetimes.join(estimates, "machine_id").groupBy(
            *constant_columns, shape, low, high
        )
        return (
            grouped.agg(*aggregates)
            .withColumns(step_columns)
            .select(*constant_columns, low, high, *update_columns)
        )

    fitted = iterate_until_converged(_initial_estimates(lifetimes), update_estimates)
    return fitted.select("machine_id", "failures", "censored", "shape", "scale_sec")
