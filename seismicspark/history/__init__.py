"""Event change history across deliveries, which an upsert does not preserve."""
