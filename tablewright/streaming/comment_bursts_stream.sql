WITH marked AS (
  SELECT video_id, commented_at,
         commented_at - lag(commented_at) OVER (PARTITION BY video_id ORDER BY commented_at) <= INTERVAL 30 MINUTE AS follows
  FROM video_comments WHERE video_id IS NOT NULL AND commented_at IS NOT NULL),
numbered AS (
  SELECT *, sum(CASE WHEN follows THEN 0 ELSE 1 END) OVER (PARTITION BY video_id ORDER BY commented_at ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked)
SELECT video_id, min(commented_at) AS first_at, max(commented_at) AS last_at, count(*) AS n FROM numbered GROUP BY video_id, burst
