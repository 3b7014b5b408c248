-- Cell groups with their congregation's label.
SELECT *
FROM dim_cell_group
LEFT JOIN dim_congregation USING (congregation_key)
