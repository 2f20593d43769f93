"""Jobs for the `songs` table: 71 audio features and a genre label per track."""
