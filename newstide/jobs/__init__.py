"""End-to-end batch jobs. Each can be rerun after a failure."""
