"""The bronze layer: landed CSV files as typed tables, each file loaded exactly once."""
