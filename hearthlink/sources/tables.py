"""Input table schemas. Each table is a file or folder at ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "country_dim": "iso3 string, country_name string",
    "catalog_countries": """
        country_code string, country_name string, iso3 string, region_name string""",
    "catalog_pages": "page_id bigint, fetched_at timestamp, body string",
    "country_pages": "page_id bigint, fetched_at timestamp, body string",
    "raw_files": "file_id bigint, file_kind string, saved_at timestamp, content binary",
    "url_list": "url string",
    "submissions": """
        row_no bigint, indicator_code string, ref_year int, obs_value double, note string,
        submitted_at timestamp""",
    "match_overrides": """
        override_id bigint, iso3 string, held_label string, catalog_label string,
        reviewed_at timestamp""",
    "landed_archives": """
        archive_id bigint, archive_name string, landed_at timestamp, zip_bytes binary""",
    "read_log": """
        attempt_id bigint, survey_key string, survey_id string, module_code string,
        file_format string, archive_name string, n_rows bigint, error_text string,
        logged_at timestamp""",
    "codebooks": """
        survey_id string, file_type string, var_name string, var_label string,
        value_labels array<struct<code bigint, label string>>, loaded_at timestamp""",
    "member_rows": """
        survey_id string, hhid string, hv001 bigint, hv002 bigint, hvidx bigint, hv005 bigint,
        hv024 int, hv025 int, hv104 int, hv105 int, hv106 int, hv112 bigint,
        loaded_at timestamp""",
    "women_rows": """
        survey_id string, caseid string, v001 bigint, v002 bigint, v003 bigint, v005 bigint,
        v012 int, v024 int, v025 int, v106 int, v108 int, v155 int, v156 int,
        loaded_at timestamp""",
    "men_rows": """
        survey_id string, mcaseid string, mv001 bigint, mv002 bigint, mv003 bigint, mv005 bigint,
        mv012 int, mv024 int, mv025 int, mv106 int, mv108 int, mv155 int, mv156 int,
        loaded_at timestamp""",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
