"""Batch jobs that write landing files or warehouse tables and can be rerun after an interruption."""
