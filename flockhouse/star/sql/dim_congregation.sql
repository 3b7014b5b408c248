-- The eight congregations, numbered in this order.
SELECT position::INT AS congregation_key, split_part(label, ' ', 1) AS congregation_code, label AS congregation_label
FROM unnest(['EN - English', 'BM - Bahasa', 'CN - Chinese', 'MM - Myanmar', 'NP - Nepali', 'TM - Tamil',
             'FP - Filipino', 'NXG - Next Generation']) WITH ORDINALITY labels(label, position)
