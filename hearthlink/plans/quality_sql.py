"""DuckDB SQL equivalents of the jobs in ``quality``, run against the input tables."""

from hearthlink.plans.persons_sql import (
    HOUSEHOLD_KEY_SQL,
    INTERVIEWS,
    MEMBERS,
    PERSON_KEY_SQL,
    PERSONS,
    RECORD_KEY_SQL,
)

COMPLETE_KEY_PREDICATE = (
    "cluster_no IS NOT NULL AND household_no IS NOT NULL AND line_no IS NOT NULL"
)

LINKAGE_COVERAGE = f"""
WITH records AS (
    SELECT {RECORD_KEY_SQL}, count(*) AS n FROM ({PERSONS}) GROUP BY ALL
), persons AS (
    SELECT survey_id, product(n)::BIGINT AS n,
           string_agg(module, '+' ORDER BY list_position(['hhm', 'wo', 'men'], module)) AS pattern
    FROM records GROUP BY {PERSON_KEY_SQL}
)
SELECT survey_id, pattern, count(*) AS n_persons, sum(n)::BIGINT AS n_linked_rows,
       n_persons / sum(n_persons) OVER (PARTITION BY survey_id) AS person_share
FROM persons GROUP BY survey_id, pattern"""

DUPLICATE_PERSON_KEYS = f"""
WITH versions AS (
    SELECT * EXCLUDE (loaded_at), count(*) AS n FROM ({PERSONS}) GROUP BY ALL
), records AS (
    SELECT {RECORD_KEY_SQL}, sum(n)::BIGINT AS n, count(*) AS n_versions FROM versions GROUP BY {RECORD_KEY_SQL}
)
SELECT {PERSON_KEY_SQL}, max(if(module = 'hhm', n, 0)) AS n_hhm, max(if(module = 'wo', n, 0)) AS n_wo,
       max(if(module = 'men', n, 0)) AS n_men, product(n)::BIGINT AS n_linked_rows,
       max(n_versions) > 1 AS conflicting
FROM records GROUP BY {PERSON_KEY_SQL} HAVING max(n) > 1"""

ORPHAN_INTERVIEWS = f"""
WITH interviews AS (SELECT {RECORD_KEY_SQL}, count(*) AS n_rows FROM ({INTERVIEWS}) GROUP BY ALL)
SELECT i.*,
       CASE WHEN NOT ({COMPLETE_KEY_PREDICATE}) THEN 'incomplete_key'
            WHEN survey_id NOT IN (SELECT survey_id FROM member_rows) THEN 'no_survey'
            WHEN NOT EXISTS (
                SELECT 1 FROM member_rows WHERE survey_id = i.survey_id AND hv001 = cluster_no
            ) THEN 'no_cluster'
            WHEN NOT EXISTS (
                SELECT 1 FROM member_rows
                WHERE survey_id = i.survey_id AND hv001 = cluster_no AND hv002 = household_no
            ) THEN 'no_household'
            ELSE 'no_line' END AS reason
FROM interviews i ANTI JOIN ({MEMBERS}) USING ({PERSON_KEY_SQL})"""

MATCH_ORPHANS = f"""
WITH interviews AS ({INTERVIEWS}), members AS ({MEMBERS}), orphans AS (
    SELECT DISTINCT {RECORD_KEY_SQL}, age FROM interviews ANTI JOIN members USING ({PERSON_KEY_SQL}) WHERE age <> 98
), free AS (
    SELECT {HOUSEHOLD_KEY_SQL}, line_no AS free_line, sex, age AS free_age
    FROM members ANTI JOIN interviews USING ({PERSON_KEY_SQL})
    WHERE line_no IS NOT NULL AND age <> 98
)
SELECT {RECORD_KEY_SQL}, age, first(free_line ORDER BY abs(age - free_age), free_line) AS proposed_line,
       min(abs(age - free_age)) AS age_gap, count(DISTINCT free_line) AS n_candidates
FROM orphans JOIN free USING ({HOUSEHOLD_KEY_SQL})
WHERE sex = if(module = 'wo', 2, 1) AND abs(age - free_age) <= 2
GROUP BY {RECORD_KEY_SQL}, age"""

REPAIR_PERSON_KEYS = f"""
WITH padded AS (
    SELECT *, if(module = 'hhm', 12, 15) AS width, lpad(case_id, width, ' ') AS id
    FROM ({PERSONS}) WHERE length(case_id) <= width
), parsed AS (
    SELECT {RECORD_KEY_SQL}, TRY_CAST(id[1:8] AS BIGINT) AS id_cluster,
           TRY_CAST(id[9:12] AS BIGINT) AS id_household, TRY_CAST(id[13:15] AS BIGINT) AS id_line
    FROM padded
    WHERE regexp_full_match(id[1:8], ' *[0-9]+') AND regexp_full_match(id[9:12], ' *[0-9]+')
      AND (module = 'hhm' OR regexp_full_match(id[13:15], ' *[0-9]+'))
)
SELECT *, CASE WHEN cluster_no <> id_cluster OR household_no <> id_household OR line_no <> id_line
               THEN 'conflict' ELSE 'filled' END AS finding
FROM parsed
WHERE cluster_no IS DISTINCT FROM id_cluster OR household_no IS DISTINCT FROM id_household
   OR (module <> 'hhm' AND line_no IS DISTINCT FROM id_line)"""

CROSS_MODULE_CONFLICTS = f"""
WITH pairs AS (
    SELECT i.*, m.sex, if(i.module = 'wo', 2, 1) AS asked_sex, m.age AS listed_age,
           m.schooling AS listed_schooling
    FROM ({INTERVIEWS}) i JOIN ({MEMBERS}) m USING ({PERSON_KEY_SQL})
)
SELECT {RECORD_KEY_SQL}, 'sex' AS attribute, sex AS member_value, asked_sex AS interview_value
FROM pairs WHERE sex IN (1, 2) AND sex <> asked_sex
UNION
SELECT {RECORD_KEY_SQL}, 'age', listed_age, age
FROM pairs WHERE age <> 98 AND listed_age <> 98 AND abs(age - listed_age) > 2
UNION
SELECT {RECORD_KEY_SQL}, 'schooling', listed_schooling, schooling
FROM pairs
WHERE schooling BETWEEN 0 AND 3 AND listed_schooling BETWEEN 0 AND 3
  AND schooling <> listed_schooling"""

ELIGIBLE_MEMBERS = f"""
WITH interviews AS (SELECT DISTINCT {RECORD_KEY_SQL}, true AS seen FROM ({INTERVIEWS})), eligible AS (
    SELECT DISTINCT {PERSON_KEY_SQL}, if(sex = 2, 'wo', 'men') AS module
    FROM ({MEMBERS})
    WHERE {COMPLETE_KEY_PREDICATE} AND sex IN (1, 2) AND age BETWEEN 15 AND if(sex = 2, 49, 59)
)
SELECT {RECORD_KEY_SQL}, seen IS NOT NULL AS interviewed
FROM eligible
SEMI JOIN (SELECT DISTINCT survey_id, module FROM interviews) USING (survey_id, module)
LEFT JOIN interviews USING ({RECORD_KEY_SQL})"""

INTERVIEW_RESPONSE_RATES = f"""
SELECT survey_id, module, count(*) AS n_eligible, count(*) FILTER (interviewed) AS n_interviewed,
       n_interviewed / n_eligible AS response_rate
FROM ({ELIGIBLE_MEMBERS}) GROUP BY survey_id, module"""

LISTED_MOTHERS = f"""
SELECT {PERSON_KEY_SQL}, CASE WHEN max(mother_line) > 0 THEN max(mother_line) END AS mother_line
FROM ({MEMBERS}) WHERE {COMPLETE_KEY_PREDICATE} GROUP BY {PERSON_KEY_SQL}"""

MOTHER_CHAINS = f"""
WITH RECURSIVE persons AS ({LISTED_MOTHERS}), walk AS (
    SELECT {PERSON_KEY_SQL}, [line_no] AS seen, mother_line AS next_line, true AS listed FROM persons
    UNION ALL
    SELECT {PERSON_KEY_SQL}, list_append(seen, next_line), mother_line, found IS NOT NULL
    FROM walk
    LEFT JOIN (SELECT {HOUSEHOLD_KEY_SQL}, line_no AS next_line, mother_line, true AS found FROM persons)
        USING ({HOUSEHOLD_KEY_SQL}, next_line)
    WHERE NOT list_contains(seen, next_line)
)
SELECT {PERSON_KEY_SQL},
       CASE WHEN NOT listed THEN 'broken' WHEN next_line IS NULL THEN 'ok' ELSE 'loop'
       END AS chain_status,
       CASE WHEN chain_status = 'ok' THEN seen[-1] END AS root_line,
       CASE WHEN chain_status = 'ok' THEN (len(seen) - 1)::INTEGER END AS generation
FROM walk WHERE next_line IS NULL OR list_contains(seen, next_line)"""
