"""Readers and writers for CSV deliveries, exports, warehouse tables, databases and scratch space."""
