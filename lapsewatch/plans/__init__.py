"""End-to-end batch jobs. Each takes its input, an output directory and settings."""
