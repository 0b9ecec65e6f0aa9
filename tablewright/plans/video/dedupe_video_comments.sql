SELECT min(row_index) AS row_index, video_id, comment, likes, sentiment, commented_at FROM video_comments GROUP BY video_id, comment, likes, sentiment, commented_at
