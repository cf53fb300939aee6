"""DuckDB reference queries over the input tables for the jobs in ``submission``."""

WHITESPACE_PATTERN = r"[\t-\r\x1c-\x1f\x85\pZ]"

OFFICIAL_NAME = """
CASE cited_name WHEN 'Norvessa' THEN 'Norvessa (Joined Provinces of)'
                WHEN 'Zarulia' THEN 'Ezaruli'
                ELSE cited_name END"""

COUNTRY_CODES = "SELECT country_name, min(iso3) AS iso3 FROM country_dim GROUP BY ALL"

STRICT_CITATIONS = rf"""
WITH split AS (
    SELECT row_no, submitted_at, string_split(regexp_extract(
        note, '^([\pL\pN_]+{WHITESPACE_PATTERN}+HWS{WHITESPACE_PATTERN}\p{{Nd}}+[^\pL\pN_]*\p{{Nd}}+)[^\pL\pN_]', 1
    ), ' ') AS pieces
    FROM submissions
), cited AS (
    SELECT row_no, submitted_at, pieces[1] AS cited_name, {OFFICIAL_NAME} AS country_name,
           pieces[3] AS period_label
    FROM split WHERE len(pieces) >= 3
)
SELECT * FROM cited LEFT JOIN ({COUNTRY_CODES}) USING (country_name)"""

HELD_PERIODS = (
    f"SELECT DISTINCT country_name, period_label, iso3 FROM ({STRICT_CITATIONS})"
)

EXTRACT_CITATIONS_LENIENT = rf"""
WITH matched AS (
    SELECT row_no, regexp_extract(
        trim(regexp_replace(nfc_normalize(note), '{WHITESPACE_PATTERN}+', ' ', 'g'), ' '),
        '^([^.:;0-9]+?) HWS ([0-9]{{4}}(?:[-–/](?:[0-9]{{4}}|[0-9]{{2}}))?)(?:[^0-9]|$)',
        ['country', 'period']) AS citation
    FROM submissions
), cited AS (
    SELECT row_no, citation.country AS cited_name, {OFFICIAL_NAME} AS country_name,
           translate(citation.period, '–/', '--') AS period_label
    FROM matched WHERE citation.country <> ''
)
SELECT row_no, country_name, period_label, iso3
FROM cited LEFT JOIN ({COUNTRY_CODES}) USING (country_name)"""

# DuckDB computes Levenshtein distance on bytes, so map each character to a single byte first.
SUGGEST_COUNTRY_NAMES = f"""
WITH cited AS (
    SELECT country_name AS cited_name, count(*) AS n_periods
    FROM ({HELD_PERIODS}) WHERE iso3 IS NULL GROUP BY ALL
)
SELECT * FROM cited LEFT JOIN LATERAL (
    SELECT country_name AS suggested_name, iso3,
           levenshtein(coded[:length(cited_name)], coded[length(cited_name) + 1:])::INTEGER
               AS distance
    FROM (
        SELECT *, array_to_string([chr(list_position(letters, c)) FOR c IN letters], '') AS coded
        FROM (SELECT *, string_split(lower(cited_name || country_name), '') AS letters
              FROM country_dim)
    )
    WHERE distance <= 2 ORDER BY distance, iso3 LIMIT 1
) ON true"""

FREQUENT_NOTE_SOURCES = """
SELECT source_text, count(*) AS n_notes
FROM (SELECT trim(lower(regexp_extract(note, '^[^.,;]*')), ' ') AS source_text FROM submissions)
WHERE source_text <> ''
GROUP BY source_text
QUALIFY 500 * n_notes >= sum(n_notes) OVER ()"""

EXCHANGE_SUBMISSION_CSV = """
SELECT * REPLACE (nullif(indicator_code, '') AS indicator_code, nullif(note, '') AS note)
FROM submissions"""
