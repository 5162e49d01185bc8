"""Parallel JDBC reads and appends for relational database tables."""

import tempfile
from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from linemetrics.schemas import INSTANT, TEXT, UTC_TIME, conform_to_schema

JDBC_URL_KEY = "spark.linemetrics.jdbcUrl"

# Standard SQL equivalents for types that Spark names differently.
_SQL_TYPES = {TEXT: "VARCHAR(1000)", INSTANT: "TIMESTAMP", UTC_TIME: "TIMESTAMP"}


def get_jdbc_url(spark: SparkSession) -> str:
    """Return the configured JDBC URL, defaulting to a new embedded Derby database in local mode.

    An embedded database is visible only to its own process, so a cluster needs an external one.
    """
    if url := spark.conf.get(JDBC_URL_KEY, None):
        return url
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {JDBC_URL_KEY} to a database that all executors can reach"
        )
    db_dir = tempfile.mkdtemp(prefix="linemetrics-database-")
    spark._jvm.System.setProperty("derby.stream.error.file", f"{db_dir}/derby.log")
    spark._jvm.System.setProperty("derby.storage.pageSize", "32768")
    return f"jdbc:derby:{db_dir}/data;create=true"


@dataclass(frozen=True)
class JdbcTable:
    """The table ``name`` at ``url``, whose first column is its integer primary key.

    JDBC converts a TIMESTAMP through the JVM's local time zone, which is ambiguous when DST ends.
    Tables created here therefore also store each instant as epoch microseconds in ``<name>_micros``.
    ``column_types`` overrides a column's default SQL type, for example for long strings.
    ``column_names`` maps schema column names to database column names where they differ.
    """

    spark: SparkSession
    url: str
    name: str
    schema: StructType
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    column_types: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[str, str] = field(default_factory=dict)
    connections: int = 8

    @property
    def key(self) -> str:
        """The name of the primary key column."""
        return self.schema.names[0]

    def create(self) -> None:
        """Create the table with its declared column types and primary key if it does not exist."""
        columns = [f"{self._named(f.name)} {self._sql_type(f)}" for f in self.schema]
        columns += [
            f"{f.name}_micros BIGINT" for f in self.schema if f.dataType == INSTANT
        ]
        columns += [f"PRIMARY KEY ({self._named(self.key)})"]
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.properties))
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            statement = connection.createStatement()
            try:
                statement.execute(f"SELECT 1 FROM {self.name} WHERE 1 = 0")
            except Py4JJavaError:
                statement.execute(f"CREATE TABLE {self.name} ({', '.join(columns)})")
        finally:
            connection.close()

    def read(self, after: int | None = None) -> DataFrame:
        """Read all rows, or those with a key greater than ``after``, in parallel by key range."""
        return self._read(*self._key_range(after))

    def append(self, df: DataFrame, max_attempts: int = 3) -> None:
        """Idempotently insert the rows whose primary key is not yet in the table.

        Each task is one transaction. If an executor is lost just after committing, the retried
        task violates the primary key, and the next attempt inserts the remaining rows.
        """
        for attempts_left in reversed(range(max_attempts)):
            try:
                return self._insert_missing(conform_to_schema(df, self.schema))
            except (Py4JJavaError, PySparkException):
                if not attempts_left:
                    raise

    def _named(self, column: str) -> str:
        return self.column_names.get(column, column)

    def _sql_type(self, column: StructField) -> str:
        default_type = _SQL_TYPES.get(column.dataType, column.dataType.simpleString())
        return self.column_types.get(column.name, default_type)

    def _insert_missing(self, df: DataFrame) -> None:
        min_key, max_key = self._key_range()
        if min_key is not None:
            df = df.join(self._read(min_key, max_key), self.key, "left_anti")
        micros_cols = {
            f"{name}_micros": F.unix_micros(name) for name in self._exact_times()
        }
        # Range-partition and sort so each connection fills its own index range in key order.
        ranged_df = df.withColumns(micros_cols).repartitionByRange(
            self.connections, self.key
        )
        output_df = ranged_df.sortWithinPartitions(self.key).withColumnsRenamed(
            dict(self.column_names)
        )
        writer = output_df.write.option("batchsize", 10_000)
        writer.jdbc(self.url, self.name, "append", dict(self.properties))

    def _reader(self, **options: str) -> DataFrameReader:
        return self.spark.read.format("jdbc").options(
            url=self.url, **self.properties, **options
        )

    def _key_range(self, after: int | None = None) -> tuple[int | None, int | None]:
        key = self._named(self.key)
        source_sql = (
            self.name if after is None else f"{self.name} WHERE {key} > {after:d}"
        )
        queries = (
            f"SELECT {agg}({key}) AS id FROM {source_sql}" for agg in ("MIN", "MAX")
        )
        bounds_df = self._reader(query=" UNION ALL ".join(queries)).load()
        return tuple(bounds_df.agg(F.min("id"), F.max("id")).first())

    def _exact_times(self) -> list[str]:
        """Return the columns with a ``_micros`` copy. Externally created tables have none."""
        db_columns = {
            name.lower() for name in self._reader(dbtable=self.name).load().columns
        }
        return [name for name in self.schema.names if f"{name}_micros" in db_columns]

    def _read(self, min_key: int | None, max_key: int | None) -> DataFrame:
        ntz_columns = (
            self._named(f.name) for f in self.schema if f.dataType == UTC_TIME
        )
        ntz_ddl = (f"{name} TIMESTAMP_NTZ" for name in ntz_columns)
        reader = self._reader(
            dbtable=self.name, fetchsize="10000", customSchema=",".join(ntz_ddl)
        )
        if min_key is not None:
            reader = reader.options(
                partitionColumn=self._named(self.key),
                lowerBound=min_key,
                upperBound=max_key,
                numPartitions=self.connections,
            )
        timestamp_cols = {
            name: F.coalesce(F.timestamp_micros(f"{name}_micros"), name)
            for name in self._exact_times()
        }
        df = reader.load().withColumnsRenamed(
            {self._named(n): n for n in self.column_names}
        )
        # This filter is pushed down to the database. It also excludes rows added during the read.
        bounded_df = df.where(F.col(self.key).between(min_key, max_key))
        return conform_to_schema(bounded_df.withColumns(timestamp_cols), self.schema)
