"""Output storage: scratch tables, atomically updated tables and CSV exports."""
