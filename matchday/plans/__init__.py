"""Jobs over a folder of landing tables.

``batch`` holds the read-only queries: each is one Catalyst plan from the
landing scan to its result. ``jobs`` holds the jobs that write stores,
quarantine tables and reports. ``scoped`` restricts them to one competition
and season.
"""
