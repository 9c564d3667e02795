"""Dataset registry, scans and sinks."""
