-- Every filled line and every run of three is listed, and all but the first occurrence of each is deleted.
WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS number FROM split),
trimmed AS (SELECT *, regexp_replace(line, '^[ \t\r\f\v]+|[ \t\r\f\v]+$', '', 'g') AS content FROM lines),
runs AS (
    SELECT doc_id, number AS first_line, lead(number, 2) OVER onward AS last_line,
           [content, lead(content) OVER onward, lead(content, 2) OVER onward] AS run
    FROM trimmed
    WHERE content <> ''
    WINDOW onward AS (PARTITION BY doc_id ORDER BY number)
    UNION ALL
    SELECT doc_id, number, number, [content] FROM trimmed WHERE content <> ''
),
later AS (
    SELECT * FROM runs
    WHERE last_line IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run ORDER BY doc_id, first_line) > 1
),
deleted AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS number, true AS gone FROM later),
rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (gone IS NULL), '') AS rest,
           count(*) AS n_lines, count(gone) AS n_lines_deleted
    FROM lines LEFT JOIN deleted USING (doc_id, number)
    GROUP BY doc_id
)
SELECT doc_id, if(n_lines_deleted > 0, rest, text) AS text, n_lines, n_lines_deleted
FROM documents JOIN rebuilt USING (doc_id)
