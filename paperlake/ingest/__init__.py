"""Feed-to-bronze ingestion: windows, caps, validation, quarantine, quality gate and watermarks."""
