"""Dashboard data, served from the stored results of the default profile."""
