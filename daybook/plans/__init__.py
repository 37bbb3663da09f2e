"""Re-runnable load, backfill and maintenance workflows that read, write and record runs."""
