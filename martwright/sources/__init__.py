"""Raw data readers, table storage and table maintenance."""
