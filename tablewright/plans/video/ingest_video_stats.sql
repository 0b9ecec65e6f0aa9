SELECT title, views, likes FROM video_stats WHERE likes > 1000000 ORDER BY views DESC NULLS LAST
