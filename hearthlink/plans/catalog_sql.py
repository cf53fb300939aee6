"""DuckDB queries over the input tables, equivalent to the jobs in ``catalog``."""

MODULE_OF_FILE_TYPE = """
CASE file_type WHEN 'Household Member Recode' THEN 'hhm'
               WHEN 'Individual Recode' THEN 'wo'
               WHEN 'Men''s Recode' THEN 'men' END"""

SCAN_CATALOG_JSON = """
WITH pages AS (
    SELECT page_id, CASE WHEN json_valid(body) THEN json_extract(body, '$.Data[*]') END AS listed
    FROM catalog_pages
), entries AS (
    SELECT page_id, unnest(listed) AS entry, generate_subscripts(listed, 1) AS entry_no FROM pages
)
SELECT page_id, entry_no::INTEGER AS entry_no,
       CASE WHEN regexp_full_match(json_extract(entry, '$.SurveyNum'), '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(entry ->> 'SurveyNum' AS BIGINT) END AS survey_num,
       entry ->> 'SurveyId' AS survey_id,
       upper(entry ->> 'FileName') AS file_name,
       entry ->> 'FileType' AS file_type,
       entry ->> 'SurveyYearLabel' AS period_label,
       entry ->> 'CountryCode' AS country_code,
       entry ->> 'CountryName' AS country_name,
       CASE WHEN regexp_full_match(json_extract(entry, '$.FileSize'), '-?[0-9]+|"[0-9]+"')
            THEN TRY_CAST(entry ->> 'FileSize' AS BIGINT) END AS file_size
FROM entries"""

PARSE_URL_LIST = r"""
SELECT url,
       TRY_CAST(regexp_extract(url, 'surv_id=([0-9]+)', 1) AS BIGINT) AS survey_num,
       upper(nullif(regexp_extract(url, 'Filename=([\pL\pN_]+[^\pL\pN_]zip)', 1), '')) AS file_name,
       survey_num IS NOT NULL AND file_name IS NOT NULL AS usable
FROM url_list
WHERE trim(url, ' ') <> ''"""

BUILD_CATALOG = f"""
SELECT survey_id, file_type, period_label, iso3, country_code, url, file_name, country_name
FROM ({SCAN_CATALOG_JSON})
JOIN ({PARSE_URL_LIST}) USING (survey_num, file_name)
JOIN catalog_countries USING (country_code, country_name)"""

CATALOG_LOSSES = f"""
WITH urls AS ({PARSE_URL_LIST})
SELECT * FROM (
    SELECT page_id, entry_no, survey_id, file_name,
           CASE WHEN NOT EXISTS (
                    SELECT 1 FROM urls u
                    WHERE u.survey_num = e.survey_num AND u.file_name = e.file_name) THEN 'no_url'
                WHEN c.country_code IS NULL THEN 'unknown_country'
                WHEN c.country_name IS DISTINCT FROM e.country_name THEN 'name_differs'
                WHEN iso3 IS NULL THEN 'no_iso3'
                WHEN period_label IS NULL THEN 'no_period'
                WHEN {MODULE_OF_FILE_TYPE} IS NULL THEN 'other_file_type' END AS reason
    FROM ({SCAN_CATALOG_JSON}) e LEFT JOIN catalog_countries c ON c.country_code = e.country_code
) WHERE reason IS NOT NULL"""
