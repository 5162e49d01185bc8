"""Apply vectorised functions to size-bounded batches of text while preserving other columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linemetrics.llm.ragged import runs

BATCH_BYTES = 4 << 20
ARROW_MAX_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Passthrough columns are packed into one struct to avoid name collisions with intermediate columns.
ROW_COLUMN = "row"

TextBatchFn = Callable[[pa.Array], Sequence[pa.Array | np.ndarray]]


def sanitize_text(column: Column | str = "text") -> Column:
    """Return the column as non-null, valid UTF-8 text."""
    return F.make_valid_utf8(F.coalesce(column, F.lit(""))).alias("text")


def doc_id_as_long() -> Column:
    """Cast ``doc_id`` to long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def quoted(name: str) -> str:
    """Quote a column name so that dots and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def pack_row(df: DataFrame, without: Sequence[str] = ()) -> Column:
    """Pack the columns of ``df`` into one struct, to be restored by :func:`unpack_row`."""
    return F.struct(
        *(quoted(name) for name in df.columns if name not in without)
    ).alias(ROW_COLUMN)


def unpack_row(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns followed by ``result_cols``, which replace any of the same name."""
    names = [
        name
        for name in df.schema[ROW_COLUMN].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW_COLUMN)[name].alias(name) for name in names), *result_cols
    )


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to just under ``BATCH_BYTES``, unless the session already sets a limit.

    Spark's default is many times larger, and each batch is held both off-heap and in the Python
    worker. The setting is not restored afterwards because plans are evaluated lazily.
    """
    if spark.conf.get(ARROW_MAX_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_MAX_BYTES_CONF, BATCH_BYTES * 15 // 16)


def split_batches(
    batches: Iterable[pa.RecordBatch], batch_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most ``batch_bytes`` of text, excluding its first row."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64
        )
        for start, end in pairwise(runs(end_offsets // batch_bytes)):
            yield batch.slice(start, end - start)
            # Workers are reused, so their allocators would otherwise retain peak memory across tasks.
            for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
                pool.release_unused()


def map_text_batches(docs: DataFrame, batch_fn: TextBatchFn, schema: str) -> DataFrame:
    """Add the columns in ``schema`` by applying ``batch_fn`` to each batch of texts.

    Only the text column is sent from the JVM to Python, and only the new columns are sent back.
    """
    configure_arrow_batch_size(docs.sparkSession)
    result_schema = StructType.fromDDL(schema)

    def apply_batch_fn(texts: pa.Array) -> pa.Array:
        outputs = (
            batch_fn(batch["text"])
            for batch in split_batches([pa.record_batch({"text": texts})])
        )
        return pa.concat_arrays(
            [pa.StructArray.from_arrays(cols, result_schema.names) for cols in outputs]
        )

    # Mark the UDF nondeterministic, or Spark would evaluate it again for a filter on its result.
    result = F.arrow_udf(apply_batch_fn, result_schema).asNondeterministic()(
        sanitize_text()
    )
    other_cols = [
        quoted(name) for name in docs.columns if name.lower() not in result_schema.names
    ]
    struct_name = result_schema.names[0]
    return docs.select(*other_cols, result.alias(struct_name)).select(
        *other_cols, f"{struct_name}.*"
    )


def build_passthrough_schema(df: DataFrame, schema: str) -> StructType:
    """Build a schema with the passthrough struct of ``df`` followed by the columns in ``schema``."""
    return StructType([df.schema[ROW_COLUMN], *StructType.fromDDL(schema)])
