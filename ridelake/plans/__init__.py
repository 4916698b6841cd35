"""Multi-step jobs and the per-job entry points in ``jobs``."""
