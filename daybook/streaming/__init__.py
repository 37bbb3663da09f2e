"""Structured Streaming versions of the loads, for input files that arrive between runs.

The functions return configured writers, so the caller chooses the trigger: `run_available_now`
for a scheduled incremental run, or `start()` to run continuously. No watermark is set, because
records can arrive weeks late and must still be processed.
"""
