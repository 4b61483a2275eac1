"""Gold layer: reporting tables for dashboards."""
