"""Reports on the health of the feed and the lake."""
