"""Reports on products, visitors, pages and the log, built on the archive and on recorded hits."""
