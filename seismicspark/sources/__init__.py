"""Event sources and sinks: the feed, GeoJSON files, a database and stored tables."""
