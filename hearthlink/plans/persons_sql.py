"""DuckDB SQL equivalents of the jobs in ``persons``, run against the input tables."""

HOUSEHOLD_KEY_SQL = "survey_id, cluster_no, household_no"
PERSON_KEY_SQL = f"{HOUSEHOLD_KEY_SQL}, line_no"
RECORD_KEY_SQL = "survey_id, module, cluster_no, household_no, line_no"
SECOND_QUARTER_START = "TIMESTAMPTZ '2025-04-01 00:00:00+00'"

MEMBERS = """
SELECT survey_id, 'hhm' AS module, hv001 AS cluster_no, hv002 AS household_no, hvidx AS line_no,
       hhid AS case_id, hv005 AS weight, hv024 AS region, hv025 AS residence, hv104 AS sex,
       hv105 AS age, hv106 AS schooling, hv112 AS mother_line, loaded_at
FROM member_rows"""

INTERVIEWS = """
SELECT survey_id, 'wo' AS module, v001 AS cluster_no, v002 AS household_no, v003 AS line_no,
       caseid AS case_id, v005 AS weight, v024 AS region, v025 AS residence, v012 AS age,
       v106 AS schooling, v108 AS claim, v155 AS test, v156 AS course, loaded_at
FROM women_rows
UNION ALL
SELECT survey_id, 'men', mv001, mv002, mv003, mcaseid, mv005, mv024, mv025, mv012,
       mv106, mv108, mv155, mv156, loaded_at
FROM men_rows"""

PERSONS = f"({MEMBERS}) UNION ALL BY NAME ({INTERVIEWS})"

HARMONIZE_MODULES = (
    f"SELECT {RECORD_KEY_SQL}, case_id, weight, claim, test, course FROM ({PERSONS})"
)

LINKABLE_SURVEYS = f"""
SELECT survey_id, count(*)::INTEGER AS n_modules,
       string_agg(module, ' ' ORDER BY list_position(['hhm', 'wo', 'men'], module)) AS modules
FROM (SELECT DISTINCT survey_id, module FROM ({PERSONS}))
GROUP BY survey_id HAVING n_modules >= 2"""

LINKED_PERSONS = f"""
SELECT k.*, hhid, hv005, caseid, v005, v108, v155, v156, mcaseid, mv005, mv108, mv155, mv156
FROM (SELECT DISTINCT {PERSON_KEY_SQL} FROM ({PERSONS})) k
LEFT JOIN member_rows h ON h.survey_id = k.survey_id AND hv001 IS NOT DISTINCT FROM cluster_no
    AND hv002 IS NOT DISTINCT FROM household_no AND hvidx IS NOT DISTINCT FROM line_no
LEFT JOIN women_rows w ON w.survey_id = k.survey_id AND v001 IS NOT DISTINCT FROM cluster_no
    AND v002 IS NOT DISTINCT FROM household_no AND v003 IS NOT DISTINCT FROM line_no
LEFT JOIN men_rows m ON m.survey_id = k.survey_id AND mv001 IS NOT DISTINCT FROM cluster_no
    AND mv002 IS NOT DISTINCT FROM household_no AND mv003 IS NOT DISTINCT FROM line_no"""

LINK_SURVEYS = (
    f"SELECT * FROM ({LINKED_PERSONS}) SEMI JOIN ({LINKABLE_SURVEYS}) USING (survey_id)"
)

RELINK_CHANGED_SURVEYS = f"""
WITH persons AS ({PERSONS}), stages AS (
    SELECT 'before' AS stage, * FROM persons WHERE loaded_at < {SECOND_QUARTER_START}
    UNION ALL SELECT 'after', * FROM persons
), records AS (
    SELECT stage, {RECORD_KEY_SQL}, count(*) AS n FROM stages GROUP BY stage, {RECORD_KEY_SQL}
    QUALIFY count(DISTINCT module) OVER (PARTITION BY stage, survey_id) >= 2
), linked AS (
    SELECT stage, survey_id, product(n)::BIGINT AS n FROM records GROUP BY stage, {PERSON_KEY_SQL}
)
SELECT survey_id,
       survey_id IN (SELECT survey_id FROM persons WHERE loaded_at >= {SECOND_QUARTER_START}) AS touched,
       sum(if(stage = 'before', n, 0))::BIGINT AS n_before,
       sum(if(stage = 'after', n, 0))::BIGINT AS n_after
FROM linked GROUP BY survey_id"""

UPSERT_PERSON_ROWS = f"""
SELECT {RECORD_KEY_SQL}, case_id, weight, claim, test, course, loaded_at
FROM ({PERSONS})
WHERE cluster_no IS NOT NULL AND household_no IS NOT NULL AND line_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY {RECORD_KEY_SQL}
    ORDER BY loaded_at DESC, weight DESC NULLS LAST, test DESC NULLS LAST, claim DESC NULLS LAST,
             course DESC NULLS LAST, case_id DESC NULLS LAST) = 1"""
