SELECT trending_date, position, trend_video_id, title, channel_title, views
FROM (SELECT trending_date, trend_video_id, title, channel_title, views,
             row_number() OVER (PARTITION BY trending_date
                                ORDER BY views DESC NULLS LAST, trend_video_id, title, channel_title) AS position
      FROM trending_videos)
WHERE position <= 5
