"""DuckDB SQL equivalents of the jobs in ``progress``, run against the input tables."""

from hearthlink.plans.gaps_sql import GAP_MANIFEST

LATEST_ATTEMPTS = """
SELECT * FROM read_log
QUALIFY row_number() OVER (
    PARTITION BY survey_key, survey_id, module_code, file_format
    ORDER BY logged_at DESC, attempt_id DESC) = 1"""

SURVEY_STATUS = f"""
SELECT survey_key, file_format, count(*) AS n_files,
       count(*) FILTER (error_text IS NULL) AS n_read, n_read >= 2 AS linkable,
       CASE WHEN linkable THEN if(n_read = n_files, 'complete', 'partial')
            ELSE if(n_read = n_files, 'too_few_modules', 'failed') END AS status,
       max(logged_at) AS last_logged_at
FROM ({LATEST_ATTEMPTS}) GROUP BY survey_key, file_format"""

PENDING_SURVEYS = f"""
WITH files AS (
    SELECT DISTINCT survey_key, survey_id, module AS module_code
    FROM ({GAP_MANIFEST}) WHERE module IS NOT NULL
), done AS (
    SELECT * FROM ({LATEST_ATTEMPTS}) WHERE error_text IS NULL
)
SELECT survey_key, count(DISTINCT (survey_id, module_code)) AS n_files,
       count(*) FILTER (file_format = 'stata') AS n_done_stata,
       count(*) FILTER (file_format = 'sas') AS n_done_sas
FROM files LEFT JOIN done USING (survey_key, survey_id, module_code)
GROUP BY survey_key
HAVING NOT (n_files >= 2 AND n_files IN (n_done_stata, n_done_sas))"""

FAILURE_REPORT = f"""
WITH failing AS (
    SELECT survey_key, survey_id, module_code FROM ({LATEST_ATTEMPTS})
    GROUP BY ALL HAVING count(error_text) = count(*)
)
SELECT a.survey_key, count(DISTINCT (a.survey_id, a.module_code)) AS n_failed_files,
       string_agg(DISTINCT a.module_code, ' ' ORDER BY a.module_code) AS modules,
       count(error_text) AS n_failed_attempts,
       last(error_text ORDER BY logged_at, attempt_id) AS last_error,
       bool_or(file_format = 'sas') AS tried_sas
FROM (SELECT DISTINCT * FROM read_log) a
JOIN failing f ON f.survey_key = a.survey_key AND f.module_code = a.module_code
              AND f.survey_id IS NOT DISTINCT FROM a.survey_id
GROUP BY a.survey_key"""

FILES_OF_FAILED_SURVEYS = f"""
SELECT * FROM ({GAP_MANIFEST})
WHERE survey_key IN (
    SELECT survey_key FROM ({LATEST_ATTEMPTS})
    WHERE file_format = 'stata' AND error_text IS NOT NULL)"""

RETRY_MANIFEST = rf"""
SELECT survey_key, survey_id, module,
       replace(file_name, 'DT.ZIP', 'SD.ZIP') AS archive_name,
       replace(file_name, 'DT.ZIP', 'FL.SAS7BDAT') AS data_file,
       regexp_replace(url, 'DT\.zip', 'SD.zip', 'gi') AS url,
       'sas_files/' || survey_key || '/' || module_key || '/microdata/' || data_file AS file_path
FROM ({FILES_OF_FAILED_SURVEYS}) WHERE module IS NOT NULL"""
