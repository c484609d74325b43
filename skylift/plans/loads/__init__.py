"""Jobs that ingest feeds and keep the weather and campaign tables up to date."""
