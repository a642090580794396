"""Table-backed chart store with one index of price points per charted symbol."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tapeline import schemas
from tapeline.functions.values import as_column
from tapeline.sinks.bulk import point_id
from tapeline.storage.tables import KeyedTable, Table

DOCUMENT_KEY = ["index_name", "timestamp_str", "last_price"]

# Part of the storage layout: changing it requires rewriting every table partitioned by symbol bucket.
SYMBOL_BUCKETS = 16


def symbol_bucket(symbol: Column | str) -> Column:
    """Return a symbol's hash bucket. Symbols are too numerous, and sometimes too long, to use as partition values."""
    return pmod(xxhash64(as_column(symbol)), lit(SYMBOL_BUCKETS)).cast("int")


class ChartSink(Protocol):
    def create_index(self, name: str) -> None:
        """Create the index if it does not exist."""

    def upsert(self, documents_df: DataFrame, token: str = "") -> None:
        """Idempotently upsert the deduplicated chart documents of the batch identified by ``token``."""


class ChartStore:
    """Stores documents bucketed and sorted by index, so index reads benefit from partition pruning and data skipping.

    Within an index, documents are keyed by timestamp string and price. Rewriting one only advances ``indexed_at``.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._indexes = Table(spark, f"{path}/indexes", "index_name string")
        self._documents = KeyedTable(
            spark,
            f"{path}/documents",
            f"{schemas.CHART_DOCUMENTS}, bucket int",
            DOCUMENT_KEY,
            precedence=col("indexed_at"),
            partition_by=["bucket"],
            sort_by=["index_name"],
        )

    def start_from(self, documents_df: DataFrame) -> None:
        """Seed the store with a copy of the given documents, unless it already exists."""
        if not self._indexes.exists():
            self.replace(documents_df)

    def index_names(self) -> DataFrame:
        return self._indexes.read()

    def documents(self) -> DataFrame:
        return self._documents.read().drop("bucket")

    def index(self, name: str) -> DataFrame:
        """Return the documents in an index, with their ``doc_id``."""
        index_filter = (col("bucket") == symbol_bucket(lit(name))) & (
            col("index_name") == name
        )
        return (
            self._documents.read()
            .filter(index_filter)
            .drop("bucket")
            .withColumn("doc_id", point_id())
        )

    def create_index(self, name: str) -> None:
        if self.index_names().filter(col("index_name") == name).isEmpty():
            self._indexes.append(
                self.spark.range(1, numPartitions=1).select(
                    lit(name).alias("index_name")
                )
            )

    def create_indexes(self, df: DataFrame) -> None:
        """Create any missing indexes listed in the ``index_name`` column."""
        self._indexes.append(df.select("index_name").subtract(self.index_names()))

    def upsert(self, documents_df: DataFrame, token: str = "") -> None:
        self._documents.upsert(
            documents_df.withColumn("bucket", symbol_bucket("index_name")), token
        )

    def compact(self) -> None:
        self._documents.compact()

    def replace(self, documents_df: DataFrame) -> None:
        """Overwrite the store with already deduplicated documents and rebuild the index list from them."""
        self._documents.replace(
            documents_df.withColumn("bucket", symbol_bucket("index_name"))
        )
        self._indexes.replace(self.documents().select("index_name").distinct())

    def discard_replaced(self) -> None:
        """Delete data that this instance wrote and later replaced."""
        self._documents.discard_replaced()
        self._indexes.discard_replaced()

    def replaced_paths(self) -> list[str]:
        """Return the paths of superseded folders that have not been deleted yet."""
        return self._documents.replaced_paths() + self._indexes.replaced_paths()
