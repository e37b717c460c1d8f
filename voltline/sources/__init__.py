"""Sources and sinks: landed tables, feed blocks, the run store, the metrics log and model tables."""
