"""Store the counts of a :class:`BitModel` in a Spark table that scales with the corpus.

Contexts are range-partitioned by their trailing bytes, and ranges are assigned to shards
round-robin. All contexts of a symbol then fall in the symbol's range, except for a few short ones
that span a boundary. Those are summed across shards, so every shard has exact counts for any symbol
in its ranges. Units are scored by routing their symbols there. No process holds all the counts.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from linemetrics.llm.bit_model import (
    CHUNK_BYTES,
    NUM_PARAMETERS,
    SYMBOL_DTYPE,
    BitModel,
    ContextCounts,
    init_parameters,
    context_sort_keys,
    short_context_keys,
    iter_symbol_chunks,
)
from linemetrics.llm.ragged import to_fixed_binary_array, factorize, runs, splitmix64
from linemetrics.sources.files import written_out

# Target number of distinct contexts per task. More contexts result in more shards.
CONTEXTS_PER_SHARD = 250_000

# Assign many ranges to each shard so that its mixer trains on a diverse set of contexts.
_RANGES_PER_SHARD = 32
_SAMPLES_PER_RANGE = 8

_BUCKET_BYTES = CHUNK_BYTES * 7 // 8
_LANES_PER_TASK = 4

_SYMBOL_COUNT_DTYPE = np.dtype([("symbol", SYMBOL_DTYPE), ("count", "<i8")])
_SHARD_SYMBOLS_SCHEMA = pa.schema({"shard": pa.int32(), "symbols": pa.binary()})
_MESSAGE_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "lane": pa.int32(),
        "chunk": pa.int32(),
        "payload": pa.binary(),
    }
)
_MESSAGE_DDL = "task int, lane int, chunk int, payload binary"


@dataclass(frozen=True)
class ContextRanges:
    """Range partition boundaries over context sort keys. They never affect the counts."""

    cuts: np.ndarray

    @property
    def shards(self) -> int:
        """The number of shards, to which ranges are assigned round-robin."""
        return len(self.cuts) // _RANGES_PER_SHARD + 1

    def dealt(self, symbols: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each shard that owns any of the symbols, with their indices in sort key order."""
        sort_keys = context_sort_keys(symbols)
        key_order = np.argsort(sort_keys, kind="stable")
        shard_ids = (
            np.searchsorted(self.cuts, sort_keys[key_order], "right") % self.shards
        )
        shard_order = np.argsort(shard_ids, kind="stable")
        for start, end in pairwise(runs(shard_ids[shard_order])):
            yield int(shard_ids[shard_order[start]]), key_order[shard_order[start:end]]

    def cut_contexts(self, shard: int) -> np.ndarray:
        """Return the contexts at a shard's range boundaries, which other shards may also hold."""
        upper_bounds, lower_bounds = (
            self.cuts[n % self.shards :: self.shards] for n in (shard, shard - 1)
        )
        return np.unique(
            short_context_keys(np.concatenate([lower_bounds, upper_bounds]))
        )


@dataclass(frozen=True)
class ContextTable:
    """Per ``shard``, the counted ``symbols`` and corpus-wide ``totals`` of boundary contexts."""

    ranges: ContextRanges
    rows: DataFrame


def count_contexts(
    units: DataFrame, shard_contexts: int = CONTEXTS_PER_SHARD
) -> ContextTable:
    """Build sharded symbol counts from the ``unit``, ``is_opening`` and ``count`` columns."""
    ranges = _sample_range_bounds(units, shard_contexts)

    def count_by_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.Table.from_batches(batches)
        for unit_indices, symbols in _iter_unit_symbols(bucket):
            symbol_counts = _aggregate_symbol_counts(
                symbols, bucket["count"].to_numpy()[unit_indices]
            )
            parts = {
                n: _serialize_records(symbol_counts.take(indices))
                for n, indices in ranges.dealt(symbol_counts["symbol"])
            }
            yield pa.record_batch(
                [list(parts), list(parts.values())], schema=_SHARD_SYMBOLS_SCHEMA
            )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts, n_buffered = [], 0
        for batch in batches:
            for part in batch["symbols"]:
                parts.append(_deserialize_records([part], _SYMBOL_COUNT_DTYPE))
                n_buffered += len(parts[-1])
                if n_buffered > 2 * CHUNK_BYTES:
                    parts = [_merge_symbol_counts(parts)]
                    n_buffered = 0
        symbol_counts = _merge_symbol_counts(parts)
        payload = _serialize_records(
            symbol_counts.take(np.argsort(symbol_counts["symbol"]["near"]))
        )
        yield pa.record_batch(
            [batch["shard"][:1], [payload]], schema=_SHARD_SYMBOLS_SCHEMA
        )

    def count_boundary_contexts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, payload in zip(batch["shard"], batch["symbols"]):
                symbol_counts = _deserialize_records([payload], _SYMBOL_COUNT_DTYPE)
                boundaries = ranges.cut_contexts(shard.as_py())
                contexts = short_context_keys(symbol_counts["symbol"]["near"])
                order, indices = np.nonzero(
                    np.append(boundaries, -1)[boundaries.searchsorted(contexts)]
                    == contexts
                )
                # Zero-count rows request the totals of contexts that only other shards have seen.
                keys = np.append(
                    contexts[order, indices] | symbol_counts["symbol"]["byte"][indices],
                    boundaries,
                )
                counts = np.pad(symbol_counts["count"][indices], (0, len(boundaries)))
                codes, keys = factorize(keys)
                columns = [
                    pa.repeat(shard, len(keys)),
                    keys,
                    _sum_by_code(codes, counts, len(keys)),
                ]
                yield pa.record_batch(columns, ["shard", "key", "count"])

    schema = "shard int, symbols binary"
    partial_counts = _group_by_bucket(units, _get_bucket_count(units)).applyInArrow(
        count_by_shard, schema
    )
    shards = _group_by_partition_id(
        partial_counts, "shard", ranges.shards
    ).applyInArrow(merge_partial_counts, schema)
    shards = written_out(shards, "context-counts")
    boundary_counts = written_out(
        shards.mapInArrow(count_boundary_contexts, "shard int, key long, count long"),
        "cut-contexts",
    )

    context = F.shiftright("key", 8).alias("context")
    global_counts = (
        boundary_counts.groupBy("key")
        .agg(F.sum("count").alias("count"))
        .select("*", context)
    )
    totals = (
        boundary_counts.select("shard", context)
        .distinct()
        .join(global_counts, "context")
        .groupBy("shard")
    )
    totals = totals.agg(F.collect_list(F.struct("key", "count")).alias("totals"))
    rows = shards.unionByName(
        written_out(totals, "cut-totals"), allowMissingColumns=True
    )
    return ContextTable(ranges, rows)


def load_context_counts(rows: pa.Table) -> ContextCounts:
    """Load the counts of one or more shards, given all their :class:`ContextTable` rows."""
    symbol_counts = _deserialize_records(
        rows["symbols"].drop_null(), _SYMBOL_COUNT_DTYPE
    )
    totals = pc.list_flatten(rows["totals"])
    keys, counts = (
        pc.struct_field(totals, name).to_numpy() for name in ("key", "count")
    )
    return ContextCounts(symbol_counts["symbol"], symbol_counts["count"], keys, counts)


def fit_parameters(table: ContextTable) -> np.ndarray:
    """Train a mixer online on each shard and return the evidence-weighted mean parameters."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbol_counts = _deserialize_records(
            shard["symbols"].drop_null(), _SYMBOL_COUNT_DTYPE
        )
        model = BitModel(load_context_counts(shard), init_parameters())
        evidence = model.learn(symbol_counts["symbol"], symbol_counts["count"])
        return pa.table(
            {
                "number": np.arange(NUM_PARAMETERS),
                "value": model.parameters,
                "evidence": evidence,
            }
        )

    averages = (
        _group_by_partition_id(table.rows, "shard", table.ranges.shards)
        .applyInArrow(train_shard, "number long, value float, evidence double")
        .where(F.col("evidence") > 0)
        .groupBy("number")
        .agg(F.sum(F.col("value") * F.col("evidence")) / F.sum("evidence"))
    )
    parameters = init_parameters()
    for index, value in averages.collect():
        parameters[index] = value
    return parameters


def with_bit_costs(
    units: DataFrame, table: ContextTable, parameters: np.ndarray
) -> DataFrame:
    """Add ``bits``, the cost of encoding each ``unit`` if ``is_opening``, or else its remainder.

    Each bucket of units (``lane``) requests the costs of its distinct symbols from the shards,
    which respond in the same order. ``units`` is read several times.
    """
    ranges = table.ranges
    n_buckets = _get_bucket_count(units)
    # Replicate the shards when a small model scores a large corpus.
    n_replicas = math.ceil(n_buckets / (_LANES_PER_TASK * ranges.shards))
    n_tasks = n_replicas * ranges.shards

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = _sort_units(pa.Table.from_batches(batches))
        bucket_id = bucket["lane"][0].as_py()
        for chunk, (_, symbols) in enumerate(_iter_unit_symbols(bucket)):
            unique_symbols, replica = (
                _factorize_symbols(symbols)[1],
                (bucket_id + chunk) % n_replicas,
            )
            origin = {"lane": bucket_id, "chunk": chunk}
            requests = [
                {
                    "task": shard * n_replicas + replica,
                    **origin,
                    "payload": _serialize_records(unique_symbols.take(indices)),
                }
                for shard, indices in ranges.dealt(unique_symbols)
            ]
            yield pa.RecordBatch.from_pylist(requests, _MESSAGE_SCHEMA)

    def score_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(requests):
            return _MESSAGE_SCHEMA.empty_table()
        parts = [
            _deserialize_records([payload], SYMBOL_DTYPE)
            for payload in requests["payload"]
        ]
        bits = BitModel(load_context_counts(shard), parameters).cost(
            np.concatenate(parts)
        )
        responses = map(
            _serialize_records,
            np.split(bits, np.cumsum([len(part) for part in parts])[:-1]),
        )
        return requests.drop_columns("payload").append_column(
            "payload", pa.array(responses)
        )

    def sum_unit_costs(bucket: pa.Table, responses: pa.Table) -> pa.Table:
        bucket, bits = _sort_units(bucket), np.zeros(len(bucket))
        for chunk, (unit_indices, symbols) in enumerate(_iter_unit_symbols(bucket)):
            codes, unique_symbols = _factorize_symbols(symbols)
            payloads = responses.filter(pc.equal(responses["chunk"], chunk)).sort_by(
                "task"
            )["payload"]
            costs = np.zeros(len(unique_symbols))
            for (_, indices), payload in zip(
                ranges.dealt(unique_symbols), payloads, strict=True
            ):
                costs[indices] = _deserialize_records([payload], np.dtype(np.float32))
            bits += np.bincount(unit_indices, costs[codes], len(bucket))
        return bucket.drop_columns("lane").append_column("bits", pa.array(bits))

    first_task = F.col("shard") * n_replicas
    replicas = table.rows.withColumn(
        "task", F.explode(F.sequence(first_task, first_task + n_replicas - 1))
    )
    requests = _group_by_bucket(units, n_buckets).applyInArrow(
        build_requests, _MESSAGE_DDL
    )
    cogrouped = _group_by_partition_id(requests, "task", n_tasks).cogroup(
        _group_by_partition_id(replicas, "task", n_tasks)
    )
    responses = _group_by_partition_id(
        cogrouped.applyInArrow(score_requests, _MESSAGE_DDL), "lane", n_buckets
    )
    schema = units.withColumn("bits", F.lit(None).cast("double")).schema
    return (
        _group_by_bucket(units, n_buckets)
        .cogroup(responses)
        .applyInArrow(sum_unit_costs, schema)
    )


def _sample_range_bounds(units: DataFrame, shard_contexts: int) -> ContextRanges:
    """Sample boundaries that give each range about the same number of distinct contexts."""
    sample_modulus = max(shard_contexts // (_RANGES_PER_SHARD * _SAMPLES_PER_RANGE), 1)

    def sample_sort_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, symbols in _iter_unit_symbols(pa.table(batch)):
                sort_keys = context_sort_keys(symbols)
                sampled_keys = np.unique(
                    sort_keys[splitmix64(sort_keys) % sample_modulus == 0]
                )
                yield pa.record_batch({"position": sampled_keys.view(np.int64)})

    sample = (
        units.mapInArrow(sample_sort_keys, "position long")
        .distinct()
        .toArrow()["position"]
        .to_numpy()
    )
    return ContextRanges(
        np.sort(sample.view(np.uint64))[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE].copy()
    )


def _get_bucket_count(units: DataFrame) -> int:
    n_bytes = units.agg(F.sum(F.octet_length("unit") + 1)).first()[0] or 1
    return math.ceil(n_bytes / _BUCKET_BYTES)


def _group_by_bucket(units: DataFrame, lanes: int) -> GroupedData:
    bucket_id = F.pmod(F.xxhash64("unit"), F.lit(lanes)).cast("int")
    return _group_by_partition_id(units.withColumn("lane", bucket_id), "lane", lanes)


def _group_by_partition_id(
    rows: DataFrame, number: str, n_partitions: int
) -> GroupedData:
    return rows.repartitionById(n_partitions, number).groupBy(number)


def _sort_units(units: pa.Table) -> pa.Table:
    return units.sort_by([("unit", "ascending"), ("is_opening", "ascending")])


def _iter_unit_symbols(units: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return iter_symbol_chunks(
        units["unit"].combine_chunks(), units["is_opening"].to_numpy()
    )


def _factorize_symbols(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_symbols = factorize(to_fixed_binary_array(symbols))
    return codes, np.frombuffer(
        unique_symbols.buffers()[1], SYMBOL_DTYPE, len(unique_symbols)
    )


def _sum_by_code(codes: np.ndarray, counts: np.ndarray, length: int) -> np.ndarray:
    totals = np.zeros(length, np.int64)
    np.add.at(totals, codes, np.ascontiguousarray(counts))
    return totals


def _aggregate_symbol_counts(symbols: np.ndarray, counts: np.ndarray) -> np.ndarray:
    codes, unique_symbols = _factorize_symbols(symbols)
    symbol_counts = np.empty(len(unique_symbols), _SYMBOL_COUNT_DTYPE)
    symbol_counts["symbol"], symbol_counts["count"] = unique_symbols, _sum_by_code(
        codes, counts, len(unique_symbols)
    )
    return symbol_counts


def _merge_symbol_counts(parts: list[np.ndarray]) -> np.ndarray:
    symbol_counts = np.concatenate(parts)
    return _aggregate_symbol_counts(symbol_counts["symbol"], symbol_counts["count"])


def _serialize_records(records: np.ndarray) -> bytes:
    """Byte-shuffle and compress records. Grouping bytes by position compresses far better."""
    return zstandard.compress(
        records.view(np.uint8).reshape(-1, records.itemsize).T.tobytes(), 1
    )


def _deserialize_records(parts: Iterable[pa.Scalar], dtype: np.dtype) -> np.ndarray:
    planes = (
        np.frombuffer(zstandard.decompress(part.as_py()), np.uint8) for part in parts
    )
    return np.frombuffer(
        b"".join(p.reshape(dtype.itemsize, -1).T.tobytes() for p in planes), dtype
    )
