"""Incremental and streaming jobs: export files processed as they arrive."""
