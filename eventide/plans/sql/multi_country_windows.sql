-- Flagged windows with record counts and their sorted distinct countries.
WITH recs AS (SELECT DISTINCT * FROM txn_log WHERE user_id IS NOT NULL),
w AS (SELECT *, epoch_us(ts) // 900000000 AS win FROM recs)
SELECT user_id, make_timestamp(win * 900000000) AS window_start,
       make_timestamp((win + 1) * 900000000) AS window_end,
       count(*) AS n_records, list_sort(list_distinct(list(country))) AS countries
FROM w GROUP BY user_id, win HAVING count(DISTINCT country) >= 2
