"""End-to-end jobs that read a source table and write a result, including error handling and cleanup."""
