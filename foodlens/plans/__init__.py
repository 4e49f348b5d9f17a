"""Multi-step jobs and the path-level query entry points."""
