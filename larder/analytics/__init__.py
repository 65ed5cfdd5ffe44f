"""Warehouse analytics for dashboards, purchasing and menu planning."""
