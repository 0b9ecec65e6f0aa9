"""Video engagement: ingest, cleaning, reports, features, regression and joins.

Inputs are the raw ``video_stats`` (one scraped row per video and visit),
``video_comments`` and ``trending_videos`` tables of a folder.
"""
