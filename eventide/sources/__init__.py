"""Sources and sinks: landed topic tables, text and JSON-line files, topic folders."""
