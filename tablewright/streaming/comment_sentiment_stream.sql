SELECT video_id, CAST(timezone('UTC', commented_at) AS DATE) AS day, count(*) AS n,
  count(*) FILTER (WHERE sentiment = 0) AS negative, count(*) FILTER (WHERE sentiment = 1) AS neutral, count(*) FILTER (WHERE sentiment = 2) AS positive
FROM video_comments WHERE video_id IS NOT NULL AND commented_at IS NOT NULL GROUP BY 1, 2
