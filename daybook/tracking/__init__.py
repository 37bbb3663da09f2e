"""Run tracking: record, search and report on run history."""
