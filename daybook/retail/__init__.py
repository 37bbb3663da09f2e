"""Retail tables and tasks: from the raw point-of-sale feed to totals, reports and features."""
