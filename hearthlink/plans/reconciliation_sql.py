"""DuckDB SQL equivalents of the jobs in ``reconciliation``, run against the input tables."""

from hearthlink.plans.catalog_sql import BUILD_CATALOG, SCAN_CATALOG_JSON
from hearthlink.plans.submission_sql import HELD_PERIODS

PUBLISHED_PERIODS = f"""
SELECT DISTINCT period_label, country_code, country_name, iso3 FROM ({BUILD_CATALOG})"""

CURRENT_OVERRIDES = """
SELECT * FROM match_overrides
QUALIFY row_number() OVER (
    PARTITION BY iso3, held_label ORDER BY reviewed_at DESC, override_id DESC) = 1"""

EFFECTIVE_HELD_PERIODS = f"""
SELECT h.*, coalesce(o.catalog_label, h.period_label) AS effective_label
FROM ({HELD_PERIODS}) h
LEFT JOIN ({CURRENT_OVERRIDES}) o ON o.iso3 = h.iso3 AND o.held_label = h.period_label"""

RECONCILIATION_REPORT = f"""
SELECT h.period_label AS held_label, h.country_name AS held_country, h.iso3 AS held_iso3, c.*,
       CASE WHEN c.country_code IS NULL THEN 'held_only'
            WHEN h.country_name IS NULL THEN 'catalog_only'
            ELSE 'matched' END AS match_status
FROM ({HELD_PERIODS}) h
FULL JOIN ({PUBLISHED_PERIODS}) c ON h.iso3 = c.iso3 AND h.period_label = c.period_label"""

APPLY_MATCH_OVERRIDES = f"""
SELECT h.period_label AS held_label, h.country_name AS held_country, h.iso3 AS held_iso3, c.*,
       CASE WHEN c.country_code IS NULL THEN 'held_only'
            WHEN h.country_name IS NULL THEN 'catalog_only'
            WHEN h.period_label = c.period_label THEN 'exact'
            ELSE 'override' END AS match_status
FROM ({EFFECTIVE_HELD_PERIODS}) h
FULL JOIN ({PUBLISHED_PERIODS}) c ON h.iso3 = c.iso3 AND h.effective_label = c.period_label"""

LABEL_YEARS = f"""
WITH labels AS (
    SELECT period_label FROM ({HELD_PERIODS}) UNION SELECT period_label FROM ({SCAN_CATALOG_JSON})
), parts AS (
    SELECT period_label, TRY_CAST(period_label[:4] AS INTEGER) AS start_year,
           TRY_CAST(period_label[6:] AS INTEGER) AS tail
    FROM labels WHERE regexp_full_match(period_label, '[0-9]{{4}}(-[0-9]{{2}}|-[0-9]{{4}})?')
)
SELECT period_label, start_year,
       CASE length(period_label)
           WHEN 4 THEN start_year
           WHEN 7 THEN start_year // 100 * 100 + tail + if(tail < start_year % 100, 100, 0)
           ELSE tail END AS end_year
FROM parts WHERE end_year >= start_year"""

DERIVE_PERIOD_BOUNDS = f"""
WITH sides AS (
    SELECT period_label, 'held' AS side FROM ({HELD_PERIODS})
    UNION SELECT period_label, 'catalog' FROM ({SCAN_CATALOG_JSON})
)
SELECT period_label, bool_or(side = 'held') AS in_held, bool_or(side = 'catalog') AS in_catalog,
       start_year, end_year
FROM sides LEFT JOIN ({LABEL_YEARS}) USING (period_label)
WHERE period_label IS NOT NULL
GROUP BY ALL"""

AUDIT_OVERRIDES = f"""
WITH years AS ({LABEL_YEARS}), held AS ({HELD_PERIODS}), published AS ({PUBLISHED_PERIODS})
SELECT override_id, iso3, held_label, catalog_label,
       CASE WHEN iso3 IS NULL OR held_label IS NULL THEN 'incomplete'
            WHEN override_id NOT IN (SELECT override_id FROM ({CURRENT_OVERRIDES}))
                THEN 'superseded'
            WHEN catalog_label IS NULL THEN 'withdrawn'
            WHEN NOT EXISTS (
                SELECT 1 FROM held WHERE iso3 = o.iso3 AND period_label = o.held_label
            ) THEN 'not_cited'
            WHEN NOT EXISTS (
                SELECT 1 FROM published WHERE iso3 = o.iso3 AND period_label = o.catalog_label
            ) THEN 'not_published'
            WHEN h.start_year <= c.end_year AND c.start_year <= h.end_year THEN 'ok'
            ELSE 'no_overlap' END AS verdict
FROM match_overrides o
LEFT JOIN years h ON h.period_label = o.held_label
LEFT JOIN years c ON c.period_label = o.catalog_label"""

MATCH_PERIODS_OVERLAP = f"""
WITH years AS ({LABEL_YEARS}), held AS (
    SELECT * FROM ({HELD_PERIODS}) LEFT JOIN years USING (period_label) WHERE iso3 IS NOT NULL
), offered AS (
    SELECT DISTINCT iso3, years.* FROM ({BUILD_CATALOG}) JOIN years USING (period_label)
)
SELECT h.iso3, h.period_label AS held_label,
       count(c.iso3) OVER (PARTITION BY h.iso3, h.period_label) AS n_candidates,
       c.period_label AS catalog_label,
       CASE WHEN c.iso3 IS NOT NULL
            THEN least(h.end_year, c.end_year) - greatest(h.start_year, c.start_year) + 1
       END AS shared_years
FROM held h
LEFT JOIN offered c ON c.iso3 = h.iso3 AND h.start_year <= c.end_year AND c.start_year <= h.end_year
QUALIFY row_number() OVER (
    PARTITION BY h.iso3, h.period_label
    ORDER BY c.period_label <> h.period_label, shared_years DESC, abs(c.end_year - h.end_year),
             abs(c.start_year - h.start_year), c.period_label) = 1"""

PERIOD_GROUPS = f"""
WITH RECURSIVE periods AS (
    SELECT * FROM (
        SELECT iso3, period_label, 'held' AS side FROM ({HELD_PERIODS})
        UNION SELECT iso3, period_label, 'catalog' FROM ({BUILD_CATALOG})
    ) JOIN ({LABEL_YEARS}) USING (period_label)
    WHERE iso3 IS NOT NULL
), reached AS (
    SELECT period_label AS origin, * FROM periods
    UNION
    SELECT origin, p.* FROM reached r
    JOIN periods p ON p.iso3 = r.iso3 AND p.start_year <= r.end_year AND r.start_year <= p.end_year
)
SELECT iso3, origin AS period_label, min(start_year) AS group_start, max(end_year) AS group_end,
       count(*) FILTER (side = 'held') AS n_held, count(*) FILTER (side = 'catalog') AS n_catalog
FROM reached GROUP BY iso3, origin"""
