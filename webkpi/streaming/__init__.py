"""Structured Streaming versions of the reports and of the session store."""
