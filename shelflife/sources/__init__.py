"""Data I/O: declared schemas, CSV import and export, versioned tables and scratch space."""
