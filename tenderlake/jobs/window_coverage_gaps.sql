-- Days between each feed's first window start and last window end that no run's window covers.
WITH w AS (
WITH s AS (
  SELECT r.run_id, r.feed, r.run_date,
         (SELECT arg_max(last_run_date, ingest_seq) FROM run_state st WHERE st.feed = r.feed AND st.written_at < r.started_at) AS saved
  FROM fetch_runs r)
SELECT run_id, feed,
       coalesce(CAST(CASE WHEN regexp_full_match(trim(saved), '\d{4}-\d{2}-\d{2}( \d{2}:\d{2}:\d{2})?') THEN try_strptime(trim(saved)[1:10], '%Y-%m-%d') END AS TIMESTAMP),
                CAST(CAST(run_date AS DATE) - CASE WHEN isodow(CAST(run_date AS DATE)) = 1 THEN 4 ELSE 1 END AS TIMESTAMP)) AS window_start,
       CAST(CAST(run_date AS DATE) AS TIMESTAMP) AS window_end
FROM s
), span AS (
    SELECT feed, min(window_start) AS lo, max(window_end) AS hi FROM w GROUP BY feed
), all_days AS (
    SELECT feed, CAST(unnest(generate_series(
               CASE WHEN lo = CAST(CAST(lo AS DATE) AS TIMESTAMP) THEN CAST(lo AS DATE) ELSE CAST(lo AS DATE) + 1 END,
               CAST(hi AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM span
    WHERE (CASE WHEN lo = CAST(CAST(lo AS DATE) AS TIMESTAMP) THEN CAST(lo AS DATE) ELSE CAST(lo AS DATE) + 1 END) <= CAST(hi AS DATE)
), covered AS (
    SELECT DISTINCT feed, CAST(unnest(generate_series(
               CASE WHEN window_start = CAST(CAST(window_start AS DATE) AS TIMESTAMP) THEN CAST(window_start AS DATE)
                    ELSE CAST(window_start AS DATE) + 1 END,
               CAST(window_end AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
    FROM w
    WHERE window_start <= window_end
)
SELECT feed, day FROM all_days
EXCEPT
SELECT feed, day FROM covered
