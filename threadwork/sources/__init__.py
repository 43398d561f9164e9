"""Reading and writing forum tables: declared-schema scans, a versioned store, layouts."""
