"""Weather ingestion pipeline, from run options and raw responses to stored daily records."""
