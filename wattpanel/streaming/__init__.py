"""Continuous loads: landed files read as streams and upserted into stored tables."""
