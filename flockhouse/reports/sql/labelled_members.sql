-- People with their congregation's label.
SELECT *
FROM dim_member
LEFT JOIN dim_congregation USING (congregation_key)
