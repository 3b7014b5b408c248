-- Every window of 200 bytes is counted. A byte goes if a repeated window starts at most 199 bytes before it.
WITH encoded AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes FROM documents),
positions AS (SELECT doc_id, bytes, unnest(range(1, octet_length(bytes) + 1)) AS place FROM encoded),
windows AS (
    SELECT doc_id, place, hex(bytes[place:place]) AS byte, md5_number(bytes[place:place + 199]) AS content,
           place + 199 <= octet_length(bytes) AS is_whole
    FROM positions
),
counted AS (SELECT *, is_whole AND count(*) OVER (PARTITION BY content) > 1 AS is_repeated FROM windows),
covered AS (
    SELECT *, bool_or(is_repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 199 PRECEDING) AS gone FROM counted
),
marked AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM covered)
SELECT doc_id, count(place) AS n_bytes, count(*) FILTER (gone) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT gone), ''))) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
