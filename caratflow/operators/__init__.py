"""The data work, as DataFrame -> DataFrame functions grouped by domain."""
