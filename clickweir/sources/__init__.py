"""Input sources: saved tables, message logs, log file directories and master data."""
