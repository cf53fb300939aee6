"""DuckDB queries that compute the final table of each ``backfills`` job from the input tables."""

from hearthlink.plans.catalog_sql import SCAN_CATALOG_JSON
from hearthlink.plans.persons_sql import PERSON_KEY_SQL, PERSONS, RECORD_KEY_SQL
from hearthlink.plans.progress_sql import SURVEY_STATUS
from hearthlink.plans.submission_sql import STRICT_CITATIONS

STREAM_LINK_MODULES = f"""
WITH records AS (
    SELECT {RECORD_KEY_SQL}, count(*) AS n, min(loaded_at) AS first_at FROM ({PERSONS}) GROUP BY ALL
)
SELECT {PERSON_KEY_SQL}, max(if(module = 'hhm', n, 0)) AS n_hhm, max(if(module = 'wo', n, 0)) AS n_wo,
       max(if(module = 'men', n, 0)) AS n_men, min(first_at) AS first_loaded_at,
       list(first_at ORDER BY first_at)[2] AS linked_at
FROM records GROUP BY {PERSON_KEY_SQL}"""

STREAM_HELD_PERIODS = f"""
SELECT country_name, period_label, iso3, count(*) AS n_notes,
       min(submitted_at) AS first_cited_at, max(submitted_at) AS last_cited_at
FROM ({STRICT_CITATIONS}) GROUP BY ALL"""

STREAM_CATALOG_FILES = f"""
SELECT survey_num, file_name, survey_id, file_type, period_label,
       count(*) OVER listings AS n_listings,
       min(fetched_at) OVER listings AS first_seen_at,
       max(fetched_at) OVER listings AS last_seen_at
FROM ({SCAN_CATALOG_JSON}) JOIN catalog_pages USING (page_id)
WHERE survey_num IS NOT NULL AND file_name IS NOT NULL
WINDOW listings AS (PARTITION BY survey_num, file_name)
QUALIFY row_number() OVER (listings ORDER BY fetched_at DESC, page_id DESC, entry_no DESC) = 1"""

STREAM_SURVEY_STATUS = (
    f"SELECT * EXCLUDE (linkable, last_logged_at) FROM ({SURVEY_STATUS})"
)

STREAM_FAILURE_RATES = """
SELECT to_timestamp(floor(epoch(logged_at) / 86400) * 86400) AS day_start, file_format,
       count(*) AS n_attempts, count(error_text) AS n_failed,
       count(error_text) / count(*) AS failure_rate,
       sum(if(error_text IS NULL, coalesce(n_rows, 0), 0))::BIGINT AS n_rows_read
FROM (SELECT DISTINCT * FROM read_log) GROUP BY ALL"""
