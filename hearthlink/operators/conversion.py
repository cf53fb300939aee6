"""Store every variable of every current data file, so later queries never reread the archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.operators.archives import get_latest_copies
from hearthlink.operators.decoded_store import DecodedStore
from hearthlink.operators.reading import every_file
from hearthlink.settings import Variable
from hearthlink.sources.decoding import LongLayout
from hearthlink.storage.scratch import materialize

DATA_FILE_KEY = ["archive_id", "member_path"]


class ConvertedFiles:
    """Values from the Stata and SAS files, stored in single-variable chunks of at most 50,000."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = DecodedStore(spark, path, LongLayout())

    def update(self, archives: DataFrame) -> None:
        """Convert each archive's latest copy if not already converted, replacing the older copy."""
        pending = get_latest_copies(archives).join(
            self._store.index.read(), "archive_id", "left_anti"
        )
        self._store.add(materialize(pending, "wishes"), archives, every_file)

    def files(self) -> DataFrame:
        """Return ``select_file_rows`` for the current archives, with variable and value labels."""
        return self._store.files().drop("part")

    def select(self, variables: Sequence[Variable]) -> DataFrame:
        """Return the records of files containing any of the variables, matched case-insensitively.

        Values keep their stored type: text for ``string`` variables and double for all others.
        """
        var_name = F.lower("var_name")

        def pivot_values(variable: Variable) -> Column:
            values = F.col("texts" if variable.dtype == "string" else "numbers")
            return F.coalesce(
                F.max(F.when(var_name == variable.name.lower(), values)), F.array()
            )

        zipped_values = F.arrays_zip(*map(pivot_values, variables))
        return (
            self._runs()
            .filter(var_name.isin([variable.name.lower() for variable in variables]))
            .groupBy(*DATA_FILE_KEY, "record_no")
            .agg(zipped_values.alias("records"))
            .select(*DATA_FILE_KEY, "record_no", F.posexplode("records"))
            .select(*DATA_FILE_KEY, F.col("record_no") + F.col("pos"), "col.*")
            .toDF(
                *DATA_FILE_KEY, "record_no", *(variable.name for variable in variables)
            )
        )

    def profile(self) -> DataFrame:
        """Return one row per file and variable, with value counts, min, max and mean."""
        variable_key = [*DATA_FILE_KEY, "var_name"]
        frequency = F.col("count")
        value = F.col("numbers")
        non_null_values = (
            F.coalesce(F.array_compact(c), F.array()).alias(c)
            for c in ("numbers", "texts")
        )
        stats = (
            self._runs()
            .select(*variable_key, *non_null_values)
            .select(*variable_key, F.inline(F.arrays_zip("numbers", "texts")))
            .groupBy(*variable_key, "numbers", "texts")
            .count()
            .groupBy(variable_key)
            .agg(
                F.sum(frequency).alias("n_filled"),
                F.count("*").alias("n_distinct"),
                F.min(value).alias("min_value"),
                F.max(value).alias("max_value"),
                (F.sum(value * frequency) / F.sum(frequency)).alias("mean_value"),
            )
        )
        metadata = self.files().select(
            *DATA_FILE_KEY, "n_rows", F.posexplode("variables")
        )
        metadata = metadata.select(
            *DATA_FILE_KEY,
            (F.col("pos") + 1).alias("var_no"),
            "col.var_name",
            "col.var_label",
            F.when(F.col("col.is_text"), "text").otherwise("number").alias("var_type"),
            "n_rows",
        )
        columns = [*metadata.columns, *stats.drop(*variable_key).columns]
        profile = metadata.join(stats, variable_key, "left").select(columns)
        return profile.fillna(0, ["n_filled", "n_distinct"])

    def _runs(self) -> DataFrame:
        return self._store.records(
            self._store.index.read().select("archive_id", "part")
        )
