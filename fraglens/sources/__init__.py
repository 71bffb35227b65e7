"""Table IO, raw page parsing and page-to-table extraction jobs."""
