"""DuckDB reference queries for the jobs in ``gaps``, run against the input tables."""

from hearthlink.plans.catalog_sql import BUILD_CATALOG, MODULE_OF_FILE_TYPE
from hearthlink.plans.reconciliation_sql import (
    CURRENT_OVERRIDES,
    EFFECTIVE_HELD_PERIODS,
    LABEL_YEARS,
    MATCH_PERIODS_OVERLAP,
)
from hearthlink.plans.submission_sql import EXTRACT_CITATIONS_LENIENT

GAP_MANIFEST = f"""
SELECT DISTINCT c.*, iso3 || '_' || period_label AS survey_key, {MODULE_OF_FILE_TYPE} AS module,
       survey_key || '_' || module AS module_key
FROM ({BUILD_CATALOG}) c
ANTI JOIN ({EFFECTIVE_HELD_PERIODS}) h ON h.iso3 = c.iso3 AND h.effective_label = c.period_label
WHERE iso3 IS NOT NULL AND period_label IS NOT NULL"""

GAPS_AFTER_OVERLAP_MATCHING = f"""
SELECT iso3, period_label FROM ({GAP_MANIFEST})
EXCEPT
SELECT iso3, catalog_label
FROM ({MATCH_PERIODS_OVERLAP}) ANTI JOIN match_overrides USING (iso3, held_label)"""

FALSE_GAPS = f"""
WITH gaps AS (
    SELECT iso3, period_label, count(DISTINCT file_name) AS n_files
    FROM ({GAP_MANIFEST}) GROUP BY ALL
), cited AS (
    SELECT row_no, c.iso3, coalesce(catalog_label, period_label) AS period_label
    FROM ({EXTRACT_CITATIONS_LENIENT}) c
    LEFT JOIN ({CURRENT_OVERRIDES}) o ON o.iso3 = c.iso3 AND o.held_label = c.period_label
)
SELECT iso3, period_label, count(*) AS n_notes, min(row_no) AS first_row_no, n_files
FROM gaps JOIN cited USING (iso3, period_label) GROUP BY ALL"""

PERIOD_COVERAGE = f"""
SELECT DISTINCT iso3, period_label, survey_key IS NOT NULL AS is_gap
FROM ({BUILD_CATALOG})
LEFT JOIN (SELECT DISTINCT iso3, period_label, survey_key FROM ({GAP_MANIFEST}))
    USING (iso3, period_label)
WHERE iso3 IS NOT NULL AND period_label IS NOT NULL"""

COVERAGE_ROLLUP = f"""
WITH periods AS (
    SELECT *, coalesce(
        (SELECT min(region_name) FROM catalog_countries WHERE iso3 = p.iso3), 'unknown'
    ) AS region_name
    FROM ({PERIOD_COVERAGE}) p
), grains AS (
    SELECT 'country' AS grain, region_name, iso3, is_gap FROM periods
    UNION ALL SELECT 'region', region_name, NULL, is_gap FROM periods
    UNION ALL SELECT 'all', NULL, NULL, is_gap FROM periods
)
SELECT grain, region_name, iso3, count(*) AS n_periods, count(*) FILTER (is_gap) AS n_gaps,
       (n_periods - n_gaps) / n_periods AS covered_share
FROM grains GROUP BY grain, region_name, iso3"""

OUTDATED_CITATIONS = f"""
WITH periods AS (
    SELECT *, row_number() OVER (ORDER BY end_year, start_year, period_label) AS place
    FROM ({PERIOD_COVERAGE}) JOIN ({LABEL_YEARS}) USING (period_label)
), covered AS (
    SELECT * FROM periods WHERE NOT is_gap
)
SELECT g.iso3, g.period_label, c.period_label AS previous_label,
       g.end_year - c.end_year AS years_since,
       NOT EXISTS (SELECT 1 FROM covered WHERE iso3 = g.iso3 AND place > g.place) AS is_newer
FROM periods g ASOF LEFT JOIN covered c ON c.iso3 = g.iso3 AND g.place > c.place
WHERE g.is_gap"""
