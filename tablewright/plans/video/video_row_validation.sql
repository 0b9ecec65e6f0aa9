SELECT row_index, video_id, 'no_id' AS reason FROM video_stats WHERE video_id IS NULL
UNION ALL
SELECT row_index, video_id, 'repeated_id' FROM (SELECT *, min(row_index) OVER (PARTITION BY video_id) AS first_row FROM video_stats WHERE video_id IS NOT NULL) WHERE row_index > first_row
UNION ALL
SELECT row_index, video_id, 'bad_date' FROM video_stats WHERE (CASE WHEN regexp_matches(trim(published_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$', 's') THEN CAST(try_strptime(substr(trim(published_at), 1, 10), '%Y-%m-%d') AS DATE) END) IS NULL
