"""DuckDB reference queries for the jobs in ``codebooks``, run against the input tables."""

from hearthlink.plans.catalog_sql import MODULE_OF_FILE_TYPE
from hearthlink.plans.persons_sql import (
    INTERVIEWS,
    RECORD_KEY_SQL,
    SECOND_QUARTER_START,
)

MERGE_DICTIONARY = f"""
SELECT survey_id, file_type, var_name, var_label,
       if(min(loaded_at) < {SECOND_QUARTER_START}, 1, 2) AS batch_no
FROM codebooks GROUP BY ALL"""

CURRENT_LABELS = f"""
WITH latest AS (
    SELECT * FROM codebooks
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY survey_id, file_type, lower(var_name))
)
SELECT survey_id, {MODULE_OF_FILE_TYPE} AS module, lower(var_name) AS var_name, entry.code,
       min(entry.label) AS label
FROM (SELECT *, unnest(value_labels) AS entry FROM latest) GROUP BY ALL"""

DECODE_VALUE_LABELS = f"""
WITH labels AS ({CURRENT_LABELS})
SELECT {RECORD_KEY_SQL},
       claim, coalesce((
           SELECT label FROM labels WHERE survey_id = i.survey_id AND module = i.module
              AND var_name = prefix || '108' AND code = claim), claim::VARCHAR) AS claim_label,
       test, coalesce((
           SELECT label FROM labels WHERE survey_id = i.survey_id AND module = i.module
              AND var_name = prefix || '155' AND code = test), test::VARCHAR) AS test_label,
       course, coalesce((
           SELECT label FROM labels WHERE survey_id = i.survey_id AND module = i.module
              AND var_name = prefix || '156' AND code = course), course::VARCHAR) AS course_label
FROM (SELECT *, if(module = 'wo', 'v', 'mv') AS prefix FROM ({INTERVIEWS})) i"""

ANSWERS = f"""
SELECT survey_id, module, weight,
       if(module = 'wo', 'v', 'mv') || unnest(['108', '155', '156']) AS var_name,
       unnest([claim, test, course]) AS code
FROM ({INTERVIEWS})"""

RESPONSE_FREQUENCIES = f"""
SELECT survey_id, var_name, a.code, coalesce(label, a.code::VARCHAR) AS value_label,
       count(*) AS n_rows, sum(weight)::BIGINT AS weight_sum,
       weight_sum / sum(weight_sum) OVER (PARTITION BY survey_id, var_name) AS weighted_share
FROM ({ANSWERS}) a LEFT JOIN ({CURRENT_LABELS}) USING (survey_id, module, var_name, code)
WHERE weight > 0 AND a.code IS NOT NULL
GROUP BY survey_id, var_name, a.code, label"""

VARIABLE_AVAILABILITY = f"""
SELECT survey_id, var_name, count(*) AS n_rows, count(code) AS n_filled,
       count(DISTINCT code) AS n_codes,
       EXISTS (
           SELECT 1 FROM codebooks c
           WHERE c.survey_id = a.survey_id AND lower(c.var_name) = a.var_name
       ) AS in_codebook
FROM ({ANSWERS}) a GROUP BY survey_id, var_name"""

LABEL_DRIFT = """
WITH wordings AS (
    SELECT lower(var_name) AS var_name, entry.code, trim(lower(entry.label), ' ') AS value_label,
           count(DISTINCT survey_id) AS n_surveys
    FROM (SELECT *, unnest(value_labels) AS entry FROM codebooks)
    WHERE entry.code IS NOT NULL AND entry.label IS NOT NULL
    GROUP BY ALL
)
SELECT *, row_number() OVER (
    PARTITION BY var_name, code ORDER BY n_surveys DESC, value_label) = 1 AS is_commonest
FROM wordings
QUALIFY count(*) OVER (PARTITION BY var_name, code) > 1"""
