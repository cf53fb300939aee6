"""A CSV table partitioned by survey and updated with dynamic partition overwrite."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from hearthlink.relational import empty_dataframe
from hearthlink.session import batched_file_listing, preferring
from hearthlink.storage import paths
from hearthlink.storage.csv_files import create_csv_writer, read_csv

MIN_PARTITION_SIZE_KEY = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class SurveyFolders:
    """UTF-8 CSV files with headers, partitioned as ``<path>/<key>=<value>/``."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, key: str):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = key

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions of the surveys in ``df``, leaving all others unchanged.

        Rebalancing writes a small survey to one file and splits a large one across many tasks.
        Each directory has a fixed overhead, so even tiny inputs are spread across cores.
        """
        rebalanced_df = df.select(self.schema.names).hint("rebalance", self.key)
        with preferring(self.spark, {MIN_PARTITION_SIZE_KEY: "64k"}):
            self._writer(rebalanced_df).save(self.path)

    def clear(self, surveys_df: DataFrame) -> None:
        """Truncate each given survey's partition, if it exists, to a header-only file."""
        if not paths.exists(self.spark, self.path) or surveys_df.isEmpty():
            return
        with batched_file_listing(self.spark):
            files_df = self.spark.read.load(
                self.path, "binaryFile", f"{BINARY_FILE_SCHEMA}, {self.key} string"
            )
        existing_df = (
            files_df.select(self.key).distinct().join(surveys_df, self.key, "left_semi")
        )
        header = [
            F.lit(name).alias(name) for name in self.schema.names if name != self.key
        ]
        self._writer(existing_df.select(self.key, *header)).option(
            "header", False
        ).save(self.path)

    def read(self) -> DataFrame:
        """Read all partitions."""
        if not paths.exists(self.spark, self.path):
            return empty_dataframe(self.spark, self.schema)
        with batched_file_listing(self.spark):
            df = read_csv(self.spark, self.path, self.schema)
        # An empty partition value reads back as null. Keys are never null, so restore it.
        return df.fillna({self.key: ""}).select(self.schema.names)

    def sizes(self, surveys_df: DataFrame) -> DataFrame:
        """Return the stored row count (``n_rows``) of each given survey, omitting empty ones.

        If ``surveys_df`` is a filter on a materialized table, Spark prunes all other partitions.
        """
        df = self.read().join(surveys_df.select(self.key), self.key, "left_semi")
        return df.groupBy(self.key).agg(F.count("*").alias("n_rows"))

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        return (
            create_csv_writer(df)
            .partitionBy(self.key)
            .option("partitionOverwriteMode", "dynamic")
        )
