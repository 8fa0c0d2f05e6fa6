"""Fetch pages from the courier and delivery feeds and parse them into typed records."""
