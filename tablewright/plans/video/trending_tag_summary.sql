WITH parts AS (
SELECT trend_video_id, views, trending_date, substr(unnest(regexp_extract_all('|' || tags, '\|("([^"]|"")*"|[^|]*)')), 2) AS part
FROM trending_videos WHERE tags <> '[none]'
),
tagged AS (
SELECT trend_video_id, views, trending_date,
       CASE WHEN regexp_full_match(part, '"([^"]|"")*"') THEN replace(substr(part, 2, length(part) - 2), '""', '"') ELSE part END AS tag
FROM parts
),
per_video AS (SELECT tag, trend_video_id, max(views) AS peak, min(trending_date) AS a, max(trending_date) AS b FROM tagged WHERE tag <> '' GROUP BY ALL)
SELECT tag, count(*) AS videos, sum(peak) AS peak_views, min(a) AS first_day, max(b) AS last_day FROM per_video GROUP BY tag
