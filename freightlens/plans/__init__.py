"""End-to-end jobs, job configuration and the command-line entry point."""
