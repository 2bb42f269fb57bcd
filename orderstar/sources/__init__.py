"""Sources and sinks: landed-file listings, feed readers, the typed feed load, the rate load, table storage."""
