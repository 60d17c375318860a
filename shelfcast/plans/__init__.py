"""End-to-end batch jobs: each takes paths, reads its input and writes its output."""
