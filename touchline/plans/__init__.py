"""End-to-end batch jobs that chain operators and publish their tables in a workspace."""
