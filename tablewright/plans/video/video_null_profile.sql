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
    WHERE rn = 1))
SELECT count(*) FILTER (WHERE video_id IS NULL) AS video_id, count(*) FILTER (WHERE title IS NULL) AS title, count(*) FILTER (WHERE published_at IS NULL) AS published_at, count(*) FILTER (WHERE keyword IS NULL) AS keyword, count(*) FILTER (WHERE likes IS NULL) AS likes, count(*) FILTER (WHERE comments IS NULL) AS comments, count(*) FILTER (WHERE views IS NULL) AS views, count(*) FILTER (WHERE interaction IS NULL) AS interaction, count(*) FILTER (WHERE year IS NULL) AS year FROM clean_videos
