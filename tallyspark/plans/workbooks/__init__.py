"""Workbook ingest and header validation jobs (``jobs``) and their reference SQL."""
