"""Silver layer: one typed row per paper, kept current by upserts."""
