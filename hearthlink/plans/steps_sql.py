"""DuckDB reference queries over the input tables for the individual ``steps``."""

from hearthlink.plans import persons_sql, progress_sql, reconciliation_sql
from hearthlink.plans.catalog_sql import (
    BUILD_CATALOG,
    MODULE_OF_FILE_TYPE,
    PARSE_URL_LIST,
    SCAN_CATALOG_JSON,
)
from hearthlink.plans.gaps_sql import GAP_MANIFEST
from hearthlink.plans.literacy_sql import SURVEY_PERIODS
from hearthlink.plans.submission_sql import STRICT_CITATIONS
from hearthlink.settings import DEFAULTS

SCAN_URL_LIST = f"SELECT url FROM ({PARSE_URL_LIST})"

EXTRACT_URL_FIELDS = (
    f"SELECT url, survey_num, file_name FROM ({PARSE_URL_LIST}) WHERE usable"
)

NORMALIZE_JOIN_KEYS = f"""
SELECT survey_num, file_name, count(page_id) AS n_entries, count(usable) AS n_lines
FROM (({SCAN_CATALOG_JSON}) UNION ALL BY NAME ({PARSE_URL_LIST})) GROUP BY ALL"""

JOIN_CATALOG_URLS = f"""
SELECT page_id, entry_no, survey_num, file_name, url
FROM ({SCAN_CATALOG_JSON}) JOIN ({PARSE_URL_LIST}) USING (survey_num, file_name)"""

JOIN_CATALOG_COUNTRIES = f"""
SELECT page_id, entry_no, country_code, country_name, iso3
FROM ({SCAN_CATALOG_JSON}) JOIN catalog_countries USING (country_code, country_name)"""

PROJECT_COLUMNS = f"SELECT DISTINCT * FROM ({BUILD_CATALOG})"

DISTINCT_PERIODS = reconciliation_sql.PUBLISHED_PERIODS

SINK_CSV = SCAN_CATALOG_JSON

SCAN_CSV = "SELECT row_no, nullif(note, '') AS note FROM submissions"

EXTRACT_CITATIONS = f"""
SELECT row_no, cited_name AS country_name, period_label FROM ({STRICT_CITATIONS})"""

RECODE_ALIASES = f"""
SELECT cited_name, country_name, count(*) AS n_notes FROM ({STRICT_CITATIONS}) GROUP BY ALL"""

LOOKUP_COUNTRY_CODE = (
    f"SELECT row_no, country_name, period_label, iso3 FROM ({STRICT_CITATIONS})"
)

RECONCILE_OUTER = reconciliation_sql.RECONCILIATION_REPORT

FILTER_NULLS = f"""
SELECT iso3, period_label FROM ({reconciliation_sql.RECONCILIATION_REPORT})
WHERE match_status = 'catalog_only' AND iso3 IS NOT NULL AND period_label IS NOT NULL"""

COVERAGE_GAPS = f"""
SELECT period_label, country_code, country_name, iso3
FROM ({reconciliation_sql.APPLY_MATCH_OVERRIDES}) WHERE match_status = 'catalog_only'"""

EXPAND_GAPS_TO_FILES = (
    f"SELECT * EXCLUDE (survey_key, module, module_key) FROM ({GAP_MANIFEST})"
)

CLASSIFY_MODULE = f"""
SELECT survey_id, file_name, file_type, {MODULE_OF_FILE_TYPE} AS module FROM ({PROJECT_COLUMNS})"""

DERIVE_STORAGE_KEYS = f"""
SELECT file_name, survey_key, module_key,
       concat_ws('/', survey_key, module_key, 'microdata', replace(file_name, 'DT.ZIP', 'FL.DTA'))
           AS file_path
FROM ({GAP_MANIFEST}) WHERE module IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY survey_key, survey_id, module) = 1"""

REWRITE_FORMAT_NAMES = rf"""
SELECT file_name, replace(file_name, 'DT.ZIP', 'FL.DTA') AS stata_file,
       replace(file_name, 'DT.ZIP', 'SD.ZIP') AS sas_archive,
       replace(file_name, 'DT.ZIP', 'FL.SAS7BDAT') AS sas_file,
       regexp_replace(url, 'DT\.zip', 'SD.zip', 'gi') AS sas_url
FROM ({PROJECT_COLUMNS})"""

SELECT_RETRY_FILES = progress_sql.FILES_OF_FAILED_SURVEYS

SELECT_VARIABLES = """
SELECT survey_id, hhid, hv001, hv002, hvidx, hv005,
       caseid, v001, v002, v003, v005, v108, v155, v156,
       mcaseid, mv001, mv002, mv003, mv005, mv108, mv155, mv156
FROM (FROM member_rows UNION ALL BY NAME FROM women_rows UNION ALL BY NAME FROM men_rows)"""

HARMONIZE_KEYS = f"SELECT {persons_sql.RECORD_KEY_SQL} FROM ({persons_sql.PERSONS})"

UNION_BY_NAME = f"""
SELECT survey_id, coalesce(hv001, v001, mv001) AS cluster_no,
       coalesce(hv002, v002, mv002) AS household_no, coalesce(hvidx, v003, mv003) AS line_no,
       hhid, hv005, caseid, v005, v108, v155, v156, mcaseid, mv005, mv108, mv155, mv156
FROM ({SELECT_VARIABLES})"""

LINK_MODULES = persons_sql.LINKED_PERSONS

SINK_PER_SURVEY = (
    f"SELECT * FROM ({persons_sql.HARMONIZE_MODULES}) WHERE module <> 'hhm'"
)

_VARIABLES = tuple(variable.name for variable in DEFAULTS.variables)
_LOAD_COUNT_AGGS = ", ".join(
    f"count(*) FILTER (lower(var_name) = '{name}') AS {name}" for name in _VARIABLES
)

NORMALIZE_COLUMN_NAMES = f"""
SELECT survey_id, file_type, {_LOAD_COUNT_AGGS}
FROM codebooks WHERE lower(var_name) IN {_VARIABLES} GROUP BY ALL"""

UNION_DISTINCT = (
    "SELECT DISTINCT survey_id, file_type, var_name, var_label FROM codebooks"
)

TAG_PROVENANCE = f"""
SELECT survey_id, file_type, var_name, var_label, {MODULE_OF_FILE_TYPE} AS module,
       iso3, period_label
FROM ({UNION_DISTINCT}) LEFT JOIN ({SURVEY_PERIODS}) USING (survey_id)"""

SINK_MERGE_DICTIONARY = UNION_DISTINCT
