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
complete_videos AS (SELECT * FROM clean_videos WHERE title IS NOT NULL AND published_at IS NOT NULL AND keyword IS NOT NULL AND year IS NOT NULL)
SELECT keyword, n, CAST(row_number() OVER (ORDER BY n DESC, keyword) - 1 AS DOUBLE) AS keyword_index FROM (SELECT keyword, count(*) AS n FROM complete_videos GROUP BY keyword)
