"""DataFrame-to-DataFrame operators: rollups, zone joins, heatmaps, scoring and similarity."""
