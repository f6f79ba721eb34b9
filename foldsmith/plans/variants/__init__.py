"""Gene variant classification from clinical evidence text."""
