"""Reading landed sources and writing snapshots, reports and stored tables."""
