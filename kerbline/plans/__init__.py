"""End-to-end jobs that read from and write to storage. Each is idempotent and safe to rerun."""
