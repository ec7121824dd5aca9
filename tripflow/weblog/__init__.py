"""Web server log parsing and batch reports."""
