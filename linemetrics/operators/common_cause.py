"""Find groups of machines that repeatedly break down in the same second and may share a supply.

A power cut stops thousands of machines at once, so a plain self-join would be quadratic. Machines
are therefore self-joined only on sparse seconds, where the fan-out is bounded. Dense seconds
(``is_crowded``) are handled, still exactly, through cohorts: machines with the same dense seconds
and the same required overlap are equivalent there, so one representative is compared per cohort.

Seconds are kept as rows or fixed-size blocks, so a frequently failing machine does not cause skew.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linemetrics.functions.events import is_breakdown
from linemetrics.operators.components import symmetrize_edges, connected_components
from linemetrics.operators.keys import (
    duplicate_keys,
    materialize_join_side,
    with_unique_ids,
)
from linemetrics.operators.scans import RunningSum
from linemetrics.operators.sequences import Sequences
from linemetrics.schemas import MACHINE_KEYS
from linemetrics.session import checkpoint_dataframe, get_shuffle_partitions
from linemetrics.sources.files import written_out

# The digest is a 128-bit fingerprint of a machine's set of dense seconds.
_COHORT_KEYS = ["needed", "crowded", "digest"]
_SALT_BUCKETS = 8
_BLOCK_SECONDS = 256


def _rename_as_other(rows: DataFrame, *join_keys: str) -> DataFrame:
    """Rename non-key columns for a self-join: ``node`` to ``other``, the rest to ``other_...``."""
    renames = {name: f"other_{name}" for name in rows.columns if name not in join_keys}
    return rows.withColumnsRenamed(renames | {"node": "other"})


def _with_overlap(pairs: DataFrame, seconds: DataFrame) -> DataFrame:
    """Add each pair's ``overlap``: the number of the given dense seconds that both nodes share.

    The node with fewer seconds is the probe side; each of its seconds is looked up in the other's.
    """
    pairs = checkpoint_dataframe(pairs)
    is_smaller = F.col("crowded") <= F.col("other_crowded")
    oriented_pairs = pairs.select(
        "node",
        "other",
        F.when(is_smaller, F.col("node")).otherwise(F.col("other")).alias("asking"),
        F.when(is_smaller, F.col("other")).otherwise(F.col("node")).alias("asked"),
    )
    overlaps = (
        oriented_pairs.join(seconds.selectExpr("node AS asking", "second"), "asking")
        .join(
            seconds.selectExpr("node AS asked", "second"),
            ["asked", "second"],
            "left_semi",
        )
        .groupBy("node", "other")
        .agg(F.count("*").alias("overlap"))
    )
    return pairs.join(overlaps, ["node", "other"], "left").fillna({"overlap": 0})


def _sparse_links(breakdowns: DataFrame, machines: DataFrame) -> DataFrame:
    """Return the links that need at least one sparse second to reach the required overlap."""
    sparse_seconds = breakdowns.where(~F.col("is_crowded")).select("second", "node")
    pair_counts = (
        sparse_seconds.join(_rename_as_other(sparse_seconds, "second"), "second")
        .where(F.col("node") < F.col("other"))
        .groupBy("node", "other")
        .count()
    )
    min_overlap = F.greatest("needed", "other_needed")
    candidates = (
        pair_counts.join(machines, "node")
        .join(_rename_as_other(machines), "other")
        .where(F.col("count") + F.least("crowded", "other_crowded") >= min_overlap)
    )
    overlaps = _with_overlap(candidates, breakdowns.where("is_crowded"))
    shortfall = min_overlap - F.col("overlap")
    return overlaps.where(shortfall.between(1, F.col("count"))).select("node", "other")


def _candidate_seconds(breakdowns: DataFrame, cohorts: DataFrame) -> DataFrame:
    """Return the dense seconds each cohort shares with another that has enough seconds to link.

    This prunes every second of a machine that fails far more often than any other.
    """
    seconds = breakdowns.where("is_crowded").join(cohorts, "node")
    size_rank = F.row_number().over(
        Window.partitionBy("second").orderBy(F.desc("crowded"))
    )
    runners_up = (
        seconds.select(
            "second", F.col("crowded").alias("runner_up"), size_rank.alias("rank")
        )
        .where(F.col("rank") == 2)
        .drop("rank")
    )
    candidates = seconds.join(materialize_join_side(runners_up), "second").where(
        "runner_up >= needed"
    )
    return checkpoint_dataframe(
        candidates.select("node", "cohort", "needed", "crowd", "second")
    )


def _blocking_signatures(seconds: DataFrame, min_shared: int) -> DataFrame:
    """Build blocking keys from pairs of seconds such that linked cohorts share at least one key.

    In a large fleet, unrelated machines often share one second but rarely two. Seconds are sorted
    by machine count and prefix-filtered: dropping the ``min_shared - 2`` densest leaves linked
    cohorts at least two shared seconds. The gaps between their positions cannot all be large, so
    at least one is within twice the average gap in both cohorts. Pairs further apart are skipped.
    """
    if min_shared < 2:
        return seconds.select("cohort", F.col("second").alias("signature"))
    suffix_len = min_shared - 2
    prefix_len = F.count("*") - suffix_len
    max_gap = F.ceil(2 * prefix_len / (F.col("needed") - suffix_len - 1))
    sizes = seconds.groupBy("cohort", "needed").agg(
        prefix_len.alias("kept"), max_gap.alias("reach")
    )
    sizes = sizes.where(F.col("kept") + suffix_len >= F.col("needed")).drop("needed")

    by_frequency = Sequences.of(
        seconds.drop("node", "needed"), ["cohort"], ["crowd", "second"]
    )
    blocks = checkpoint_dataframe(
        by_frequency.scan(place=RunningSum(F.lit(1)))
        .rows.join(materialize_join_side(sizes), "cohort")
        .where("place <= kept")
        .withColumn("reach", F.least("reach", "kept"))
        .groupBy(
            "cohort",
            "reach",
            F.expr(f"(place - 1) DIV {_BLOCK_SECONDS}").alias("block"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "second")))["second"].alias(
                "seconds"
            )
        )
    )
    block_offset = F.explode(
        F.sequence(F.lit(0), F.ceil(F.col("reach") / _BLOCK_SECONDS))
    )
    # Index range, within the lookahead block, of the seconds to pair with the current one.
    offset = F.col("place") - F.col("ahead") * _BLOCK_SECONDS
    start_index = F.greatest(offset + 1, F.lit(0))
    end_index = offset + F.col("reach")
    length = F.greatest(
        F.least(end_index - start_index + 1, F.lit(_BLOCK_SECONDS)), F.lit(0)
    )
    successors = F.slice("following", (start_index + 1).cast("int"), length.cast("int"))
    # Without the hint, Spark may broadcast the repartitioned side and run the join in one task.
    lookahead_blocks = blocks.selectExpr(
        "cohort", "block", "seconds AS following"
    ).hint("merge")
    return (
        blocks.withColumn("ahead", block_offset)
        .withColumn("block", F.col("block") + F.col("ahead"))
        .repartition(get_shuffle_partitions(seconds.sparkSession), "cohort", "block")
        .join(lookahead_blocks, ["cohort", "block"])
        .select("*", F.posexplode("seconds").alias("place", "first"))
        .select("cohort", "first", F.explode(successors).alias("follower"))
        .select("cohort", F.xxhash64("first", "follower").alias("signature"))
    )


def _cohort_links(
    breakdowns: DataFrame, cohorts: DataFrame, min_shared: int
) -> DataFrame:
    """Return each pair of distinct cohorts linked by dense seconds alone once, with their sizes."""
    seconds = _candidate_seconds(breakdowns, cohorts)
    signatures = written_out(_blocking_signatures(seconds, min_shared), "signatures")
    duplicate_signatures = materialize_join_side(
        duplicate_keys(signatures, ["signature"])
    )
    probes = checkpoint_dataframe(
        signatures.join(duplicate_signatures, "signature", "left_semi")
    )
    salted = probes.withColumn("salt", F.pmod(F.hash("cohort"), F.lit(_SALT_BUCKETS)))
    replicated = probes.withColumn("salt", F.explode(F.lit(list(range(_SALT_BUCKETS)))))
    min_overlap = F.greatest("needed", "other_needed")
    candidates = (
        salted.join(
            _rename_as_other(replicated, "signature", "salt"), ["signature", "salt"]
        )
        .where(F.col("cohort") < F.col("other_cohort"))
        .select("cohort", "other_cohort")
        .distinct()
        .join(cohorts, "cohort")
        .join(_rename_as_other(cohorts), "other_cohort")
        .where(F.least("crowded", "other_crowded") >= min_overlap)
    )
    linked = _with_overlap(candidates, seconds).where(F.col("overlap") >= min_overlap)
    return linked.select("node", "other", "size", "other_size")


def _dense_links(
    breakdowns: DataFrame, machines: DataFrame, min_shared: int
) -> tuple[DataFrame, DataFrame]:
    """Return edges connecting the machines linked by dense seconds, and their ``links`` counts."""
    by_cohort = machines.groupBy(*_COHORT_KEYS)
    cohorts = by_cohort.agg(F.min("node").alias("node"), F.count("*").alias("size"))
    cohorts = checkpoint_dataframe(
        with_unique_ids(cohorts, "cohort", ["node"], after=0)
    )
    linked = checkpoint_dataframe(_cohort_links(breakdowns, cohorts, min_shared))
    degrees = (
        cohorts.selectExpr("node", "size - 1 AS links")
        .union(linked.select("node", "other_size"))
        .union(linked.select("other", "size"))
        .groupBy("node")
        .agg(F.sum("links").alias("links"))
    )
    representatives = cohorts.join(degrees.where(F.col("links") > 0), "node")
    members = machines.join(
        representatives.withColumnRenamed("node", "other"), _COHORT_KEYS
    )
    edges = members.select("node", "other").union(linked.select("node", "other"))
    return edges, members.select("node", "links")


def _label_groups(members: DataFrame, link_counts: DataFrame) -> DataFrame:
    """Return each member with its total ``links`` and its component's size and smallest key."""
    groups = members.groupBy("component").agg(
        F.min("node").alias("smallest"), F.count("*").alias("group_size")
    )
    return (
        members.join(
            link_counts.groupBy("node").agg(F.sum("links").alias("links")), "node"
        )
        .join(materialize_join_side(groups), "component")
        .select(
            "node.*",
            *(F.col("smallest")[name].alias(f"group_{name}") for name in MACHINE_KEYS),
            "group_size",
            "links",
        )
    )


def common_cause_groups(
    enriched: DataFrame,
    min_shared: int = 5,
    min_share: Decimal = Decimal("0.01"),
    max_quiet_crowd: int = 32,
) -> DataFrame:
    """Return every machine that is linked to another, with its group (connected component).

    Two machines are linked if they share at least ``min_shared`` breakdown seconds and these make
    up at least ``min_share`` of each machine's total. A group is identified by its smallest machine
    key. ``max_quiet_crowd`` only splits the work between the sparse and dense paths and does not
    change the result.
    """
    breakdowns = checkpoint_dataframe(
        enriched.where(is_breakdown())
        .select(
            F.struct(*MACHINE_KEYS).alias("node"),
            F.unix_seconds("event_time").alias("second"),
        )
        .distinct()
    )
    machine_counts = breakdowns.groupBy("second").agg(F.count("*").alias("crowd"))
    shared_seconds = materialize_join_side(machine_counts.where(F.col("crowd") > 1))
    flagged_breakdowns = breakdowns.join(shared_seconds, "second", "left").withColumn(
        "is_crowded", F.col("crowd") > max_quiet_crowd
    )
    min_overlap = F.greatest(
        F.ceil(F.count("*") * min_share), F.lit(max(min_shared, 1))
    )
    hashes = (
        F.when(F.col("is_crowded"), F.xxhash64(F.lit(seed), "second"))
        for seed in (1, 2)
    )
    machines = checkpoint_dataframe(
        flagged_breakdowns.groupBy("node").agg(
            min_overlap.cast("int").alias("needed"),
            F.count_if("is_crowded").alias("crowded"),
            F.array(*map(F.bit_xor, hashes)).alias("digest"),
        )
    )

    edges = checkpoint_dataframe(_sparse_links(flagged_breakdowns, machines))
    link_counts = symmetrize_edges(edges).select("node", F.lit(1).alias("links"))
    dense_machines = machines.where(F.col("crowded") >= F.col("needed"))
    if not dense_machines.isEmpty():
        dense_edges, dense_link_counts = _dense_links(
            flagged_breakdowns, dense_machines, min_shared
        )
        edges = edges.union(dense_edges)
        link_counts = link_counts.union(dense_link_counts)
    return _label_groups(connected_components(edges), link_counts)
