"""Sources and sinks: landed raw tables, landed response pages, warehouse tables."""
