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
  FROM video_comments WHERE video_id IS NOT NULL),
joined AS (SELECT v.keyword, c.* FROM clean_comments c JOIN clean_videos v ON v.video_id = c.video_id),
per_kw AS (SELECT keyword, count(*) AS comments, count(*) FILTER (WHERE sentiment = 0) AS negative,
                  count(*) FILTER (WHERE sentiment = 1) AS neutral, count(*) FILTER (WHERE sentiment = 2) AS positive,
                  avg(likes_comment) AS mean_comment_likes FROM joined GROUP BY keyword),
videos AS (SELECT keyword, count(*) AS videos FROM clean_videos GROUP BY keyword)
SELECT v.keyword, v.videos, coalesce(p.comments, 0) AS comments, coalesce(p.negative, 0) AS negative,
       coalesce(p.neutral, 0) AS neutral, coalesce(p.positive, 0) AS positive,
       CASE WHEN coalesce(p.comments, 0) > 0 THEN p.positive / p.comments END AS positive_share,
       p.mean_comment_likes
FROM videos v LEFT JOIN per_kw p ON p.keyword IS NOT DISTINCT FROM v.keyword
