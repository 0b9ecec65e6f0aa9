SELECT 'video_stats' AS "table", count(*) AS rows_read, count(video_id) AS rows_with_key, count(DISTINCT video_id) AS distinct_keys, count(video_id) - count(DISTINCT video_id) AS duplicates_removed FROM video_stats
UNION ALL
SELECT 'video_comments', count(*), count(video_id), count(DISTINCT video_id), count(video_id) - count(DISTINCT video_id) FROM video_comments
