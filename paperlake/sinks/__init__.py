"""Output sinks: named JSON batches, overwritten tables, upserted tables and watermarks."""
