"""Data sources and sinks: files, feeds, remote services and warehouse tables."""
