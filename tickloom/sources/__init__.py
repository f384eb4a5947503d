"""Sources and sinks: landed tables, topics, the tick table and job outputs."""
