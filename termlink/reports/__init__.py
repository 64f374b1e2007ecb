"""Reports on the dictionary, the feeds, and the quality and usage of matching results."""
