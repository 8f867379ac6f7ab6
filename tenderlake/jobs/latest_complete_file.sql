-- Newest finished archive of every download run.
WITH c AS (SELECT f.* FROM export_files f JOIN fetch_runs r USING (run_id) WHERE f.mtime >= r.started_at),
g AS (SELECT run_id, feed, bool_or(suffix(path, '.crdownload') OR suffix(path, '.part')) AS pending,
             arg_max({'path': path, 'mtime': mtime}, (mtime, path)) FILTER (WHERE suffix(path, '.zip')) AS best
      FROM c GROUP BY run_id, feed)
SELECT run_id, feed, best.path AS path, best.mtime AS mtime FROM g WHERE NOT pending AND best IS NOT NULL
