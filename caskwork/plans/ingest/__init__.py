"""Sales ingestion: bulk downloads, date range loads, corrections and malformed exports."""
