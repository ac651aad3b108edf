"""Dashboard metrics by region, period, location and network, computed from raw event rows."""
