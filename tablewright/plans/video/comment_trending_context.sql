WITH clean_videos AS (
  SELECT video_id, title, published_at, keyword, likes, comments, views, likes + comments + views AS interaction,
         CAST(year(published_at) AS INTEGER) AS year
  FROM (
    SELECT video_id, title, CASE WHEN regexp_matches(trim(published_at), '^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?$', 's') THEN CAST(try_strptime(substr(trim(published_at), 1, 10), '%Y-%m-%d') AS DATE) END AS published_at, keyword,
           CAST(trunc(coalesce(likes, 0)) AS BIGINT) AS likes,
           CAST(trunc(coalesce(comments, 0)) AS BIGINT) AS comments,
           CAST(trunc(coalesce(views, 0)) AS BIGINT) AS views
    FROM (SELECT *, row_number() OVER (PARTITION BY video_id ORDER BY row_index) AS rn
          FROM video_stats WHERE video_id IS NOT NULL)
    WHERE rn = 1)),
days AS (SELECT title, trending_date, max(views) AS views FROM trending_videos GROUP BY ALL),
titled AS (
  SELECT c.row_index, c.video_id, v.title, CAST(timezone('UTC', c.commented_at) AS DATE) AS day
  FROM video_comments c LEFT JOIN clean_videos v ON v.video_id = c.video_id)
SELECT c.row_index, c.video_id, d.trending_date, d.views, c.day - d.trending_date AS days_since
FROM titled c ASOF LEFT JOIN days d ON d.title = c.title AND d.trending_date <= c.day
