"""Find 64-bit fingerprints within a small Hamming distance (after Tang et al., EDBT 2015).

Fingerprints adjacent in Gray order share many bits. An index node covers a run of them, and stores
the ``mask`` of the bits on which they all agree and the ``pattern`` of those bits. Masks only gain
bits toward the leaves, so the distance between two nodes is a lower bound for their descendants.
Once it exceeds the threshold, the pair of subtrees is pruned.

Fingerprints within distance d match exactly in at least one of any d + 1 disjoint bands. Each band
therefore has its own sort order, which starts from that band and requires an exact match in it.
This way each page is compared with only a few others, regardless of the total page count.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.sources.files import written_out

NODES_PER_PAGE = 1024

_PAGES_PER_TASK = 256
_FAN_OUT = 4

TreeLevel = tuple[np.ndarray, np.ndarray]


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_bits: int, page_nodes: int = NODES_PER_PAGE
) -> DataFrame:
    """Return all fingerprint pairs (``node`` < ``other``) within Hamming distance ``max_bits``.

    ``fingerprints`` must be unique on ``fingerprint``, and is read several times. ``page_nodes``
    limits the rows that a task compares at once, and never affects the result.
    """
    if not 0 <= max_bits < 64 or page_nodes < _FAN_OUT:
        raise ValueError(
            f"max_bits must be from 0 to 63, and page_nodes at least {_FAN_OUT}"
        )
    leaves = fingerprints.select(
        F.explode(F.sequence(F.lit(0), F.lit(max_bits))).alias("band"),
        F.col("fingerprint").alias("id"),
        F.lit(-1).cast("long").alias("mask"),
        F.col("fingerprint").alias("pattern"),
    )
    pairs = _find_candidate_pairs(
        leaves, fingerprints.count(), max_bits, page_nodes
    ).where("node != other")
    ordered_pair = [
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    ]
    return pairs.select(*ordered_pair).distinct()


def _find_candidate_pairs(
    nodes: DataFrame, nodes_per_band: int, max_bits: int, page_nodes: int
) -> DataFrame:
    """Return the node pairs on one level that cannot be pruned, including self-pairs.

    Nodes are grouped into pages, which form the nodes of the parent level. Only page pairs that
    survive pruning at that level are joined and compared.
    """
    n_bands = max_bits + 1
    ranked = _with_gray_rank(nodes, 64 // n_bands)
    if nodes_per_band <= page_nodes:
        root = _build_pages(ranked.withColumn("page", F.col("band")))
        page_pairs = root.selectExpr(
            "band", "nodes", "nodes AS others", "true AS is_same"
        )
    else:
        n_partitions = math.ceil(
            n_bands * nodes_per_band / (page_nodes * _PAGES_PER_TASK)
        )
        sort_columns = ["band", "rank"]
        sorted_nodes = ranked.repartitionByRange(
            n_partitions, *sort_columns
        ).sortWithinPartitions(*sort_columns)
        paged_nodes = sorted_nodes.selectExpr(
            "*", f"monotonically_increasing_id() DIV {page_nodes} AS page"
        )
        pages = written_out(_build_pages(paged_nodes), "gray-pages")
        max_pages_per_band = (
            pages.groupBy("band").count().agg(F.max("count")).first()[0]
        )
        page_pairs = (
            _find_candidate_pairs(
                pages.drop("nodes"), max_pages_per_band, max_bits, page_nodes
            )
            .join(pages.selectExpr("band", "id AS node", "nodes"), ["band", "node"])
            .join(
                pages.selectExpr("band", "id AS other", "nodes AS others"),
                ["band", "other"],
            )
            .selectExpr("band", "nodes", "others", "node = other AS is_same")
        )

    def compare_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        band_bits = 64 // n_bands
        for batch in batches:
            for band, left, right, is_same in zip(*batch.columns):
                band_mask = (2**band_bits - 1) << (64 - band_bits * (band.as_py() + 1))
                a, b = _search_tree_pair(
                    left.values, right.values, is_same.as_py(), band_mask, max_bits
                )
                pair_ids = [
                    left.values.field("id").take(a),
                    right.values.field("id").take(b),
                ]
                yield pa.record_batch(
                    [pa.repeat(band, len(a)), *pair_ids], ["band", "node", "other"]
                )

    return page_pairs.mapInArrow(compare_pages, "band int, node long, other long")


def _with_gray_rank(nodes: DataFrame, band_bits: int) -> DataFrame:
    """Add the Gray code rank of each id, after rotating its band into the high bits."""
    rotation = f"band * {band_bits}"
    rotated_id = F.expr(
        f"shiftleft(id, {rotation}) | shiftrightunsigned(id, 64 - {rotation})"
    )
    ranked = nodes.withColumn("rank", rotated_id)
    rank = F.col("rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    # Flip the sign bit so that a signed sort gives unsigned order.
    return ranked.withColumn("rank", rank.bitwiseXOR(-(2**63)))


def _build_pages(paged_nodes: DataFrame) -> DataFrame:
    """Aggregate each page into a parent node that lists its children and has the first one's id."""
    common_ones = F.bit_and("pattern")
    differing_bits = F.bit_or("pattern").bitwiseXOR(common_ones)
    nodes = F.sort_array(F.collect_list(F.struct("rank", "id", "mask", "pattern")))
    pages = paged_nodes.groupBy("band", "page").agg(
        F.min_by("id", "rank").alias("id"),
        F.bit_and("mask").bitwiseAND(F.bitwise_not(differing_bits)).alias("mask"),
        common_ones.alias("pattern"),
        nodes.alias("nodes"),
    )
    return pages.drop("page")


def _build_page_tree(nodes: pa.StructArray, depth: int) -> list[TreeLevel]:
    """Return the masks and patterns for each level of a page's tree, from root to leaves."""
    levels = [
        tuple(
            nodes.field(name).to_numpy().view(np.uint64) for name in ("mask", "pattern")
        )
    ]
    for _ in range(depth):
        masks, patterns = levels[-1]
        group_starts = np.arange(0, len(masks), _FAN_OUT)
        common_ones = np.bitwise_and.reduceat(patterns, group_starts)
        differing_bits = np.bitwise_or.reduceat(patterns, group_starts) ^ common_ones
        levels.append(
            (
                np.bitwise_and.reduceat(masks, group_starts) & ~differing_bits,
                common_ones,
            )
        )
    return levels[::-1]


def _search_tree_pair(
    left: pa.StructArray,
    right: pa.StructArray,
    is_same: bool,
    band_mask: int,
    max_bits: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse two page trees for node pairs within ``max_bits`` that agree on ``band_mask``."""
    depth = math.ceil(math.log(max(len(left), len(right)), _FAN_OUT))
    left_offsets, right_offsets = np.divmod(np.arange(_FAN_OUT**2), _FAN_OUT)
    a = b = np.zeros(1, np.int64)
    for (left_masks, left_patterns), (right_masks, right_patterns) in zip(
        _build_page_tree(left, depth), _build_page_tree(right, depth)
    ):
        a = (_FAN_OUT * a[:, None] + left_offsets).ravel()
        b = (_FAN_OUT * b[:, None] + right_offsets).ravel()
        is_valid = (
            (a < len(left_masks))
            & (b < len(right_patterns))
            & ((a <= b) | (not is_same))
        )
        a, b = a[is_valid], b[is_valid]
        differing_bits = (
            (left_patterns[a] ^ right_patterns[b]) & left_masks[a] & right_masks[b]
        )
        is_candidate = (np.bitwise_count(differing_bits) <= max_bits) & (
            differing_bits & band_mask == 0
        )
        a, b = a[is_candidate], b[is_candidate]
    return a, b
