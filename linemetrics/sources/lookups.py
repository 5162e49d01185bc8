"""Size-based broadcast hints for lookup tables."""

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linemetrics.sources.files import Location

MAX_BROADCAST_BYTES = 4 * 1024 * 1024


def broadcast_if_small(
    df: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to ``df`` if its input files total at most ``max_bytes``."""
    files = (Location(df.sparkSession, unquote(uri)) for uri in df.inputFiles())
    return F.broadcast(df) if sum(file.size() for file in files) <= max_bytes else df
