"""Test column expressions against Python's exact arithmetic and datetime handling."""

from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from zoneinfo import ZoneInfo

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from linemetrics.functions import clock, oee
from linemetrics.functions.exact import mean, percentage, quotient
from linemetrics.functions.linear import solve
from linemetrics.functions.text import fill
from linemetrics.schemas import INSTANT, build_schema
from tests.brute_force import round_half_away
from tests.builders import event, make_df, collect_tuples

pytestmark = pytest.mark.usefixtures("spark")

OPERAND_SCHEMA = build_schema(top=DecimalType(28, 2), bottom=DecimalType(28, 2))
AMOUNT_STRATEGY = st.decimals(-(10**10), 10**10, places=2) | st.decimals(
    -3, 3, places=2
)


def evaluate_expression(expression, pairs):
    operands_df = make_df(
        ({"top": numerator, "bottom": denominator} for numerator, denominator in pairs),
        OPERAND_SCHEMA,
    )
    return [
        value
        for (value,) in collect_tuples(
            operands_df.select(expression(F.col("top"), F.col("bottom")))
        )
    ]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(AMOUNT_STRATEGY, AMOUNT_STRATEGY.filter(bool)),
        min_size=1,
        max_size=60,
    )
)
@example([(23, 160), (-23, 160), (23, -160), (1, 20_000), (10**19 - 1, 2 * 10**23)])
def test_percentage_rounds_once_half_away_from_zero(pairs):
    expected = [
        round_half_away(100 * Fraction(numerator) / Fraction(denominator))
        for numerator, denominator in pairs
    ]
    assert evaluate_expression(percentage, pairs) == expected


def test_quotient_is_exact_within_decimal_range():
    max_value = Decimal("9999999999999999.99")
    pairs = [(max_value, 1), (-3 * max_value, 3), (1288490188200100, 1)]
    assert evaluate_expression(quotient, pairs) == [
        max_value,
        -max_value,
        1288490188200100,
    ]


def test_overflow_returns_null_instead_of_undefined_quotient_default():
    undefined_pairs = [(1, 0), (0, 0), (None, 1), (1, None)]
    overflow_pairs = [(10**16, 1), (-(10**25), 1)]
    assert evaluate_expression(quotient, undefined_pairs + overflow_pairs) == [None] * 6
    assert evaluate_expression(oee.quality, undefined_pairs + overflow_pairs) == [
        0,
        0,
        0,
        0,
        None,
        None,
    ]
    assert evaluate_expression(oee.performance, undefined_pairs + overflow_pairs) == [
        100
    ] * 5 + [None]
    assert evaluate_expression(oee.performance, [(-3, -2), (-1, -2), (1, -2)]) == [
        100,
        50,
        -50,
    ]


def test_mean_just_below_rounding_midpoint_rounds_down(spark):
    value = F.when(F.col("id") < 5000, Decimal("0.01")).otherwise(Decimal("0.00"))
    assert collect_tuples(
        spark.range(10_001).withColumn("value", value).agg(mean("value"))
    ) == [(0,)]


@settings(max_examples=8, deadline=None)
@given(
    st.lists(
        st.datetimes(datetime(1960, 1, 1), datetime(2036, 1, 1)),
        min_size=1,
        max_size=40,
    )
)
@example([datetime(1969, 12, 31, 23, 59, 59, 999_999), datetime(2025, 10, 5, 2, 30)])
def test_hours_and_dates_ignore_the_session_time_zone(times):
    utc_times = [time.replace(tzinfo=UTC) for time in times]
    result_df = make_df(
        ({"event_time": time} for time in utc_times), build_schema(event_time=INSTANT)
    ).select(
        clock.hour_start(clock.event_hour()),
        clock.event_date(),
        clock.local_date("event_time", "Europe/Berlin"),
    )
    assert collect_tuples(result_df) == [
        (
            time.replace(minute=0, second=0, microsecond=0, tzinfo=None),
            time.date(),
            time.astimezone(ZoneInfo("Europe/Berlin")).date(),
        )
        for time in utc_times
    ]


def test_templates_keep_two_decimals_and_render_nulls_as_none():
    message_col = fill("{good_units} units in {cycle_time_sec}s")
    events_df = make_df([event(1, cycle="1200.5", good=None)])
    assert collect_tuples(events_df.select(message_col)) == [
        ("None units in 1200.50s",)
    ]


def test_linear_systems_match_numpy(spark):
    matrix = [[9.0, 2.0, -1.0], [2.0, 5.0, 0.5], [-1.0, 0.5, 3.0]]
    vector = [1.0, -2.0, 4.0]
    solution = solve(
        [list(map(F.lit, row)) for row in matrix], list(map(F.lit, vector))
    )
    expected = np.linalg.solve(matrix, vector)
    assert spark.range(1).select(*solution).first() == pytest.approx(expected)
