-- Processing window of every fetch run.
WITH s AS (
  SELECT r.run_id, r.feed, r.run_date,
         (SELECT arg_max(last_run_date, ingest_seq) FROM run_state st WHERE st.feed = r.feed AND st.written_at < r.started_at) AS saved
  FROM fetch_runs r)
SELECT run_id, feed,
       coalesce(CAST(CASE WHEN regexp_full_match(trim(saved), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(trim(saved)[1:10], '%Y-%m-%d') END AS TIMESTAMP),
                CAST(CAST(run_date AS DATE) - CASE WHEN isodow(CAST(run_date AS DATE)) = 1 THEN 4 ELSE 1 END AS TIMESTAMP)) AS window_start,
       CAST(CAST(run_date AS DATE) AS TIMESTAMP) AS window_end
FROM s
