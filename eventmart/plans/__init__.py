"""Multi-step jobs that write warehouse tables: landing, refresh, batches, merges."""
