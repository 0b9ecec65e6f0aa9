SELECT channel_title, count(DISTINCT trend_video_id) AS videos, count(DISTINCT (trend_video_id, trending_date)) AS days, max(views) AS max_views, min(trending_date) AS first_day, max(trending_date) AS last_day FROM trending_videos GROUP BY channel_title
