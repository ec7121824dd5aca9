"""End-to-end jobs that take input and output locations. Run them with `python -m tripflow`."""
