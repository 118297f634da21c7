"""I/O for CSV exports, stored tables and the shared scratch directory."""
