"""End-to-end jobs over trip tables: staging, marts, checks, reports."""
