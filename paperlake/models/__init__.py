"""Models over stored papers: text classification, topics, related papers and volume forecasts."""
