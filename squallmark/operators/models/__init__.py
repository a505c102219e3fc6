"""Models fitted to the history. Each is built from aggregations, so no fit leaves the cluster."""
