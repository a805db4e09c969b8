"""Models fitted to clean records, used to cross-check readings and to speed up manual review."""
