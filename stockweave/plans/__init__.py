"""End-to-end jobs that read tables or files, publish tables and are safe to rerun."""
