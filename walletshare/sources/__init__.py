"""Sources and sinks: input tables, stored layers, CSV files and the serving load."""
