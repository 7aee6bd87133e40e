"""The agent type dimension table, backed by a database or by files.

Both implementations upsert rows of ``id`` and ``type_name``: they create the table if needed,
insert new ids, update the names of existing ids and leave all other rows unchanged.
"""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass, field

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.schemas import AGENT_TYPES, MAX_NAME_LENGTH
from fleetgauge.sources.dataset import read_file
from fleetgauge.sources.stored import SnapshotTable

_NAME_COLUMN = f"type_name VARCHAR({MAX_NAME_LENGTH})"


@dataclass(frozen=True)
class FileDimension:
    """A dimension backed by a snapshot table that supports upserts, or by read-only Parquet or CSV."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        table = self._table()
        return table.exists() or table.holds_plain_files()

    def read(self) -> DataFrame:
        table = self._table()
        return (
            table.read()
            if table.exists()
            else read_file(self.spark, self.path, AGENT_TYPES)
        )

    def upsert(self, updates_df: DataFrame) -> None:
        self._table().merge(
            updates_df,
            lambda target, source: target.join(source, "id", "left_anti").unionByName(
                source
            ),
        )

    def _table(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path, AGENT_TYPES)


@dataclass(frozen=True)
class DatabaseDimension:
    """A dimension accessed over JDBC. The JDBC driver jar must be on the classpath."""

    spark: SparkSession
    url: str
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    table: str = "agent_types"

    def exists(self) -> bool:
        with self._transaction() as connection:
            return _has_table(connection, self.table)

    def read(self) -> DataFrame:
        df = self.spark.read.jdbc(self.url, self.table, properties=self.properties)
        return df.select(
            F.col("id").cast("bigint").alias("id"),
            F.col("type_name").cast("string").alias("type_name"),
        )

    def upsert(self, updates_df: DataFrame) -> None:
        """Write to a staging table, then upsert from it in one transaction using standard SQL."""
        staging_table = f"{self.table}_{uuid.uuid4().hex[:12]}"
        writer = updates_df.write.option("createTableColumnTypes", _NAME_COLUMN)
        try:
            writer.jdbc(self.url, staging_table, properties=self.properties)
            self._apply(staging_table)
        finally:
            with self._transaction() as connection:
                if _has_table(connection, staging_table):
                    connection.createStatement().execute(f"DROP TABLE {staging_table}")

    def _apply(self, staging_table: str) -> None:
        table = self.table
        with self._transaction() as connection:
            execute = connection.createStatement().execute
            if not _has_table(connection, table):
                execute(
                    f"CREATE TABLE {table} (id BIGINT PRIMARY KEY, {_NAME_COLUMN} NOT NULL)"
                )
            execute(
                f"UPDATE {table} SET type_name = "
                f'(SELECT s."type_name" FROM {staging_table} s WHERE s."id" = {table}.id) '
                f'WHERE id IN (SELECT s."id" FROM {staging_table} s)'
            )
            execute(
                f'INSERT INTO {table} (id, type_name) SELECT s."id", s."type_name" '
                f'FROM {staging_table} s WHERE s."id" NOT IN (SELECT t.id FROM {table} t)'
            )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        jvm = self.spark.sparkContext._jvm
        properties = jvm.java.util.Properties()
        properties.update(self.properties)
        if driver_class := self.properties.get("driver"):
            # Jars added with --packages are visible only to Spark's own class loader.
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connection = (
                loader.loadClass(driver_class)
                .newInstance()
                .connect(self.url, properties)
            )
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        connection.setAutoCommit(False)
        try:
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


Dimension = FileDimension | DatabaseDimension


def _has_table(connection: JavaObject, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    tables = metadata.getTables(None, connection.getSchema(), name, None)
    with closing(tables):
        return tables.next()
