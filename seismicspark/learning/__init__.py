"""Models trained on the catalog. Evaluation, where applicable, uses a time-based train/test split at a cutoff date."""
