"""Sources: the delivered tables, raw log files, the sensor sheet and equipment JSON."""
