"""DataFrame-to-DataFrame operators over trips, counters and request logs."""
