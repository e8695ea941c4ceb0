"""Read-only data-quality checks of stored tables, landed responses and staged load files."""
