"""Output storage: CSV folders, persisted tables and the cluster's shared workspace."""
