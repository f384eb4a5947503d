"""Batch jobs that write tables. Each job is idempotent, so reruns do not duplicate rows."""
