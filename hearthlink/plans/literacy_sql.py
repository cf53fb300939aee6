"""DuckDB reference queries for the jobs in ``literacy``, run against the input tables."""

from hearthlink.plans.catalog_sql import BUILD_CATALOG
from hearthlink.plans.persons_sql import (
    HOUSEHOLD_KEY_SQL,
    INTERVIEWS,
    MEMBERS,
    PERSON_KEY_SQL,
)
from hearthlink.plans.quality_sql import LISTED_MOTHERS

INTERVIEW_SCORES = f"""
SELECT *, CASE WHEN weight > 0 THEN
              CASE WHEN test IN (1, 2) THEN 1
                   WHEN test = 0 THEN 0
                   WHEN test IS NULL AND claim IN (1, 2) THEN 1
                   WHEN test IS NULL AND claim = 3 THEN 0 END
          END AS score
FROM ({INTERVIEWS})"""

SCORED_INTERVIEWS = f"SELECT * FROM ({INTERVIEW_SCORES}) WHERE score IS NOT NULL"

LITERACY_RATES = f"""
SELECT survey_id, module, count(*) AS n_interviews, count(score) AS n_scored,
       sum(weight * score) / sum(weight) FILTER (score IS NOT NULL) AS literacy_rate
FROM ({INTERVIEW_SCORES}) GROUP BY ALL"""

LITERACY_CUBE = f"""
WITH named AS (
    SELECT survey_id, module, weight, score,
           CASE residence WHEN 1 THEN 'town' WHEN 2 THEN 'countryside' ELSE 'unknown' END AS place,
           CASE WHEN age BETWEEN 15 AND 24 THEN '15-24' WHEN age BETWEEN 25 AND 34 THEN '25-34'
                WHEN age BETWEEN 35 AND 49 THEN '35-49' WHEN age BETWEEN 50 AND 59 THEN '50-59'
                ELSE 'unknown' END AS band,
           CASE WHEN schooling BETWEEN 0 AND 3 THEN schooling::VARCHAR ELSE 'unknown' END AS stage
    FROM ({SCORED_INTERVIEWS})
)
SELECT survey_id, module, coalesce(place, 'all') AS residence, coalesce(band, 'all') AS age_group,
       coalesce(stage, 'all') AS schooling, count(*) AS n_scored,
       sum(weight * score) / sum(weight) AS literacy_rate
FROM named GROUP BY survey_id, module, CUBE (place, band, stage)"""

LITERACY_PARITY = f"""
SELECT survey_id,
       weighted_avg(score, if(module = 'wo', weight, NULL)) AS women_rate,
       weighted_avg(score, if(module = 'men', weight, NULL)) AS men_rate,
       women_rate / nullif(men_rate, 0) AS gender_parity,
       weighted_avg(score, if(module = 'wo' AND residence = 1, weight, NULL)) AS town_rate,
       weighted_avg(score, if(module = 'wo' AND residence = 2, weight, NULL)) AS countryside_rate,
       countryside_rate / nullif(town_rate, 0) AS location_parity
FROM ({SCORED_INTERVIEWS}) WHERE age BETWEEN 15 AND 24 GROUP BY survey_id"""

SURVEY_PERIODS = f"""
SELECT survey_id, iso3, period_label, TRY_CAST(period_label[:4] AS INTEGER) AS start_year
FROM ({BUILD_CATALOG})
WHERE iso3 IS NOT NULL AND regexp_matches(period_label, '^[0-9]{{4}}')
QUALIFY row_number() OVER (PARTITION BY survey_id ORDER BY iso3, period_label) = 1"""

LITERACY_TREND = f"""
SELECT iso3, module, start_year, count(DISTINCT survey_id) AS n_surveys,
       sum(weight * score) / sum(weight) AS literacy_rate,
       lag(start_year) OVER years AS previous_year,
       (literacy_rate - lag(literacy_rate) OVER years) / (start_year - previous_year)
           AS yearly_change
FROM ({SCORED_INTERVIEWS}) JOIN ({SURVEY_PERIODS}) USING (survey_id)
GROUP BY iso3, module, start_year
WINDOW years AS (PARTITION BY iso3, module ORDER BY start_year)"""

HOUSEHOLD_LITERACY = f"""
WITH households AS (
    SELECT {HOUSEHOLD_KEY_SQL}, count(DISTINCT line_no) AS n FROM ({MEMBERS})
    WHERE cluster_no IS NOT NULL AND household_no IS NOT NULL GROUP BY ALL
), assessed AS (
    SELECT {HOUSEHOLD_KEY_SQL},
           CASE avg(score) WHEN 1 THEN 'all' WHEN 0 THEN 'none' ELSE 'some' END AS verdict
    FROM ({SCORED_INTERVIEWS}) GROUP BY ALL
)
SELECT survey_id, coalesce(verdict, 'unassessed') AS readers, count(*) AS n_households,
       sum(n)::BIGINT AS n_members
FROM households LEFT JOIN assessed USING ({HOUSEHOLD_KEY_SQL}) GROUP BY ALL"""

LOWEST_LITERACY_CLUSTERS = f"""
WITH clusters AS (
    SELECT survey_id, cluster_no, count(*) AS n_scored, sum(score)::BIGINT AS n_literate,
           n_literate / n_scored AS literate_share
    FROM ({SCORED_INTERVIEWS}) WHERE cluster_no IS NOT NULL
    GROUP BY survey_id, cluster_no HAVING n_scored >= 10
)
SELECT survey_id, (row_number() OVER (
           PARTITION BY survey_id ORDER BY literate_share, n_scored DESC, cluster_no
       ))::INTEGER AS rank_no,
       cluster_no, n_scored, n_literate, literate_share
FROM clusters QUALIFY rank_no <= 5"""

LITERACY_BY_MOTHER = f"""
WITH scored AS ({SCORED_INTERVIEWS}), children AS (
    SELECT {PERSON_KEY_SQL}, mother_line, max(score) AS score
    FROM ({LISTED_MOTHERS}) JOIN scored USING ({PERSON_KEY_SQL})
    WHERE mother_line <> line_no GROUP BY ALL
), mothers AS (
    SELECT {HOUSEHOLD_KEY_SQL}, line_no AS mother_line, max(score) AS mother_score
    FROM scored WHERE module = 'wo' GROUP BY ALL
)
SELECT survey_id, mother_score, count(*) AS n_children, sum(score)::BIGINT AS n_literate,
       avg(score) AS literate_share
FROM children JOIN mothers USING ({HOUSEHOLD_KEY_SQL}, mother_line) GROUP BY ALL"""

LITERACY_STANDARD_ERRORS = f"""
WITH rated AS (
    SELECT *, sum(weight) OVER whole AS total, sum(weight * score) OVER whole / total AS rate
    FROM ({SCORED_INTERVIEWS}) WINDOW whole AS (PARTITION BY survey_id, module)
), units AS (
    SELECT survey_id, module, rate, region, residence, cluster_no,
           sum(weight * (score - rate) / total) AS z
    FROM rated GROUP BY ALL
), spreads AS (
    SELECT *, count(*) OVER stratum AS n, z - avg(z) OVER stratum AS deviation
    FROM units WINDOW stratum AS (PARTITION BY survey_id, module, region, residence)
), errors AS (
    SELECT survey_id, module, count(DISTINCT (region, residence)) AS n_strata, count(*) AS n_units,
           rate AS literacy_rate, sqrt(sum(if(n > 1, n / (n - 1) * deviation ^ 2, 0))) AS std_error
    FROM spreads GROUP BY ALL
)
SELECT * REPLACE (if(std_error < 1e-12, 0, std_error) AS std_error) FROM errors"""
