"""End-to-end jobs that write results: the batch run and incremental updates of stored tables."""
