"""Readers for recorded telemetry, stored as one ``<name>.parquet`` file or directory per table."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import schemas
from fleetgauge.sources.files import HadoopFileSystem

TABLE_SCHEMAS = {
    "event_messages": schemas.MESSAGE_SCHEMA,
    "metric_messages": schemas.MESSAGE_SCHEMA,
    "event_deliveries": schemas.DELIVERED_MESSAGE_SCHEMA,
    "agent_requests": schemas.REQUEST_SCHEMA,
    "watched_requests": schemas.REQUEST_SCHEMA,
    "agent_types": schemas.AGENT_TYPES,
    "agent_type_updates": schemas.TYPE_UPDATE_SCHEMA,
    "dashboard_views": schemas.DASHBOARD_VIEW_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """Reads tables with their declared schemas, in batch or streaming mode."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{str(self.folder).rstrip('/')}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        return stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])


def read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read Parquet, or CSV with a header if the path ends in ``.csv``."""
    reader = spark.read.schema(schema)
    if path.endswith(".csv"):
        return reader.csv(
            path, header=True, escape='"', mode="FAILFAST", enforceSchema=False
        )
    return reader.parquet(path)


def with_file_position(df: DataFrame) -> DataFrame:
    """Add ``source`` (the Parquet file path) and ``position`` (the row index within that file)."""
    file_path = F.col("_metadata.file_path")
    row_index = F.col("_metadata.row_index")
    return df.withColumns({"source": file_path, "position": row_index})


def stream_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a Parquet directory or file. Data present at startup is read as one micro-batch."""
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source requires a directory or glob, so wrap a single file name in a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{file_name}}}"
    return spark.readStream.schema(schema).parquet(path)
