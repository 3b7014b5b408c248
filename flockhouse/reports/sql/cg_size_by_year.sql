-- Running groups and their recorded sizes, repeated for every year.
SELECT unnest(range(2020, 2031))::INT AS year, congregation_label, count(*) AS cg_count,
       sum(cg_size)::BIGINT AS total_cg_members
FROM labelled_groups
WHERE congregation_label IS NOT NULL AND status <> 'Archived'
GROUP BY congregation_label
