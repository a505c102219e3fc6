"""Data sources and sinks: input folders, HTTP services and warehouse tables."""
