"""Readers of the holdings tables, settings documents and spreadsheet grids, and the report sinks."""
