"""DuckDB reference queries over the input tables for the jobs in ``weights``."""

from hearthlink.plans.persons_sql import INTERVIEWS, PERSONS

RAKE_WEIGHTS = f"""
WITH RECURSIVE cells AS (
    SELECT survey_id, module, residence, age // 5 * 5 AS age_group,
           sum(weight)::BIGINT AS weight_sum
    FROM ({PERSONS})
    WHERE (module = 'wo' OR sex = 2) AND weight > 0
      AND age BETWEEN 15 AND 49 AND residence IN (1, 2)
    GROUP BY ALL
), targets AS (
    SELECT survey_id, level, sum(weight_sum) AS target
    FROM (SELECT *, unnest([residence, age_group]) AS level FROM cells WHERE module = 'hhm')
    GROUP BY ALL
), raked AS (
    SELECT 0 AS step, survey_id, residence, age_group, weight_sum, 1::DOUBLE AS factor
    FROM cells WHERE module = 'wo'
    UNION ALL
    SELECT step + 1, survey_id, residence, age_group, weight_sum,
           factor * coalesce(
               target / sum(weight_sum * factor) OVER (PARTITION BY survey_id, level), 1)
    FROM (SELECT *, if(step % 2 = 0, residence, age_group) AS level FROM raked)
    LEFT JOIN targets USING (survey_id, level)
    WHERE step < 40
)
SELECT * EXCLUDE (step) FROM raked WHERE step = 40"""

TRIM_WEIGHTS = f"""
WITH RECURSIVE weights AS (
    SELECT survey_id, module, weight, count(*) AS n_rows
    FROM ({INTERVIEWS}) WHERE weight > 0 GROUP BY ALL
), spreading AS (
    SELECT survey_id, module, sum(weight * n_rows)::DOUBLE AS total,
           3.5 * total / sum(n_rows) AS cap, 1::DOUBLE AS scale
    FROM weights GROUP BY survey_id, module
    UNION ALL
    SELECT survey_id, module, total, cap,
           (total - cap * sum(if(scale * weight > cap, n_rows, 0)))
               / sum(if(scale * weight > cap, 0, weight * n_rows)) AS raised
    FROM spreading JOIN weights USING (survey_id, module)
    GROUP BY survey_id, module, total, cap, scale
    HAVING raised > scale
)
SELECT survey_id, module, weight, n_rows, max(least(cap, scale * weight)) AS trimmed_weight
FROM weights JOIN spreading USING (survey_id, module) GROUP BY ALL"""
