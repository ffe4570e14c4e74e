"""Reading raw tables and writing job output."""
