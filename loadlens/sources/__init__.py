"""Readers and writers: input tables, the paginated API, landing files, manifests and warehouse tables."""
