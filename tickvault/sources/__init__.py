"""Data sources and sinks: datasets, landing zones, warehouse tables and exports."""
