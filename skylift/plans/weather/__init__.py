"""Reports on stored weather data, plus completeness and freshness audits."""
