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
clean_comments AS (
  SELECT video_id, comment, CAST(trunc(likes) AS BIGINT) AS likes_comment, CAST(trunc(sentiment) AS INTEGER) AS sentiment, commented_at
  FROM video_comments WHERE video_id IS NOT NULL)
SELECT v.video_id, v.title, v.published_at, v.keyword, v.likes, v.comments, v.views, v.interaction, v.year, c.comment, c.likes_comment, c.sentiment, c.commented_at FROM clean_comments c JOIN clean_videos v ON v.video_id = c.video_id
