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
sums AS (SELECT keyword, avg(views) AS mean_views, CAST(count(views) AS HUGEINT) AS n,
                sum(CAST(views AS HUGEINT) * CAST(views AS HUGEINT)) AS s2, sum(CAST(views AS HUGEINT)) AS s1
         FROM clean_videos GROUP BY keyword),
num AS (SELECT *, (n * s2 - s1 * s1) * 100 AS c100, n * n AS d FROM sums),
cents AS (SELECT *, c100 // d AS q, c100 % d AS rem FROM num),
rounded AS (SELECT *, q + CASE WHEN 2 * rem > d OR (2 * rem = d AND q % 2 = 1) THEN 1 ELSE 0 END AS rc FROM cents)
SELECT keyword, mean_views, CAST(c100 AS DOUBLE) / 100 / CAST(d AS DOUBLE) AS var_views,
       format('{:,.2f}', mean_views) AS mean_views_text,
       format('{:,}', rc // 100) || '.' || lpad(CAST(rc % 100 AS VARCHAR), 2, '0') AS var_views_text
FROM rounded
