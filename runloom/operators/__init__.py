"""General-purpose DataFrame operators used by the jobs. None requires an entire group to fit in one task."""
