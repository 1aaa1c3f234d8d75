"""Table scans, landed-JSON parsing and ingest, CSV exchange and table sinks."""
