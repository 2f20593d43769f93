"""Jobs for the `trending_videos` table: one row per video and trending date, with all columns stored as strings."""
