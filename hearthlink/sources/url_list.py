"""Read, write and parse the download list: plain text with one URL per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthlink.functions.urls import extract_file_name, extract_survey_num


def write_url_list(urls: DataFrame, path: str) -> None:
    """Write the ``url`` column as text files, overwriting any existing list."""
    urls.select("url").write.mode("overwrite").text(path, lineSep="\n")


def read_url_list(
    spark: SparkSession, path: str, line_end: str | None = None
) -> DataFrame:
    """Read a URL list into a ``url`` column. By default LF, CRLF and CR are all line separators."""
    return spark.read.text(path, lineSep=line_end).toDF("url")


def parse_urls(lines: DataFrame) -> DataFrame:
    """Parse each non-blank URL's survey number and file name; it is ``usable`` if it has both."""
    url = F.col("url")
    fields = [
        extract_survey_num(url).alias("survey_num"),
        extract_file_name(url).alias("file_name"),
    ]
    # Use a generator instead of a projection so that pushed-down filters don't rerun the regexes.
    return (
        lines.filter(F.trim(url) != "")
        .select(url, F.inline(F.array(F.struct(*fields))))
        .withColumn(
            "usable", F.col("survey_num").isNotNull() & F.col("file_name").isNotNull()
        )
    )
