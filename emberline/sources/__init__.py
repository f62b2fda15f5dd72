"""Input readers, table storage and result exports."""
