"""Batch jobs that load an export through the RAW and staging layers into the star schema."""
