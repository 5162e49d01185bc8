"""Store token ids as Parquet list columns, laid out for selective reads.

Files hold contiguous, ascending ranges of document ids. Row groups and pages are small and have
statistics and page indexes, so a filter on ``doc_id`` reads only a few pages. With column pruning,
a query that omits ``ids`` reads no token data.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import Literal
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linemetrics.llm.batches import (
    ROW_COLUMN,
    pack_row,
    split_batches,
    unpack_row,
    build_passthrough_schema,
)
from linemetrics.llm.ragged import to_list_array
from linemetrics.llm.shards import SHARD_BYTES, Shards
from linemetrics.llm.tokenizing import END_ID, make_encoder_factory

_STORED_TOKENS_SCHEMA = "shard int, start_in_shard long, n_tokens long, ids array<int>"


@dataclass(frozen=True)
class TokenFileLayout:
    """Encoding and size settings for token files. A document is never split across pages."""

    encoding: Literal["dictionary", "delta"] = "dictionary"
    row_group_bytes: int = 16 << 20
    page_bytes: int = 1 << 20
    page_rows: int = 128

    def options(self) -> dict[str, str | int | bool]:
        """Return the options for Spark's Parquet writer."""
        # With dictionary encoding disabled, Parquet v2 stores integers as bit-packed deltas.
        version = {"dictionary": "v1", "delta": "v2"}[self.encoding]
        return {
            "compression": "zstd",
            "parquet.writer.version": version,
            "parquet.enable.dictionary": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int = END_ID,
    layout: TokenFileLayout = TokenFileLayout(),
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each document, append ``end_id``, and write to a new directory at ``path``.

    An empty text is stored as just ``end_id``. Null ids sort first, and rows with the same id are
    ordered by text hash. Columns other than the text are stored as metadata. The shard index is
    written last, so incomplete output cannot be read.
    """
    get_encoder = make_encoder_factory(docs.sparkSession, tokenizer_path, end_id)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches):
            tokens = get_encoder().encode(batch["text"])
            spans = [tokens_written + tokens.offsets[:-1], np.diff(tokens.offsets)]
            ids = to_list_array(tokens.ids, tokens.offsets)
            yield pa.record_batch(
                [batch[ROW_COLUMN], batch["shard"], *spans, ids], schema.names
            )
            tokens_written += len(tokens.ids)

    rows = Shards.of(docs, shard_bytes).arranged(docs, pack_row(docs, without=["text"]))
    schema = build_passthrough_schema(rows, _STORED_TOKENS_SCHEMA)
    tokenized = unpack_row(rows.mapInArrow(encode_batches, schema), *schema.names[1:])
    tokenized.write.options(**layout.options()).parquet(f"{path}/tokens")

    stored_tokens = docs.sparkSession.read.parquet(f"{path}/tokens")
    shard_sizes = stored_tokens.groupBy("shard").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    start = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    shard_sizes.withColumn("start", start).write.parquet(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's metadata, ``n_tokens``, ``ids`` and global token offset, ``start``."""
    # Safe to broadcast: one row per shard, so at most MAX_SHARDS rows.
    shards = F.broadcast(spark.read.parquet(f"{path}/shards").select("shard", "start"))
    stored_tokens = spark.read.parquet(f"{path}/tokens").drop("start")
    with_offsets = stored_tokens.join(shards, "shard").withColumn(
        "start", F.expr("start + start_in_shard")
    )
    return with_offsets.drop("shard", "start_in_shard")


def checksums(ids: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each list of ids, encoded as little-endian 32-bit integers."""
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )


def checksum(ids: Column | str) -> Column:
    """Apply :func:`checksums` to a column of non-null arrays."""
    return F.arrow_udf(checksums, "long")(ids)
