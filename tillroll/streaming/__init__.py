"""Jobs that update tables incrementally as files and deliveries arrive."""
