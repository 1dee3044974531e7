"""Source feeds: their declared fields, readers for delivered files, and landing."""
