"""Reader for input tables, each stored as a ``<name>.parquet`` file or folder in the data directory."""

from pyspark.sql import DataFrame, SparkSession

from tapeline import schemas
from tapeline.session import set_utc_timezone


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Its naive timestamps are UTC, so the session time zone is set to match."""
    return (
        set_utc_timezone(spark)
        .read.schema(schemas.TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )
