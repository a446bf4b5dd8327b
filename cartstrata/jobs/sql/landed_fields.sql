-- Each data line with its fields as text, and as every type of number that they spell.
WITH lines AS (
    SELECT *, regexp_replace(line_text, '\r$', '') AS content
    FROM landing_lines
    WHERE line_no <> 1 AND trim(regexp_replace(line_text, '\r$', ''), ' ') <> ''
),
split AS (
    SELECT
        *,
        CASE
            WHEN feed = 'shop_sales'
            THEN regexp_extract_all(content || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
            ELSE regexp_extract_all(content || ';', '("(?:[^"]|"")*"|[^;]*);', 1)
        END AS raw_fields
    FROM lines
),
unquoted AS (
    SELECT
        file_name, line_no, feed, line_text,
        [
            nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '') FOR f IN raw_fields
        ] AS texts
    FROM split
)
SELECT
    *,
    [try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS INTEGER) FOR f IN texts] AS ints,
    [try_cast(regexp_extract(f, '^[+-]?[0-9]+$') AS BIGINT) FOR f IN texts] AS longs,
    [try_cast(regexp_extract(f, '^[0-9.eE+-]+$') AS DOUBLE) FOR f IN texts] AS doubles
FROM unquoted
