-- How far each feed's saved watermark trails its latest run.
WITH s AS (SELECT feed, arg_max(last_run_date, ingest_seq) AS saved FROM run_state GROUP BY feed),
r AS (SELECT feed, max(CAST(run_date AS DATE)) AS last_run FROM fetch_runs GROUP BY feed),
j AS (SELECT coalesce(s.feed, r.feed) AS feed, saved, last_run FROM s FULL JOIN r ON s.feed = r.feed),
d AS (SELECT *, CASE WHEN regexp_full_match(trim(saved), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN CAST(try_strptime(trim(saved)[1:10], '%Y-%m-%d') AS DATE) END AS saved_day FROM j)
SELECT feed, saved, saved_day, last_run, CAST(last_run - saved_day AS INTEGER) AS lag_days FROM d
