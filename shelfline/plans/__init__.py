"""Multi-step jobs that write tables: quality history, incremental cleaning, full refresh, catalog."""
