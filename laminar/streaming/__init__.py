"""Structured Streaming jobs over the claim feed and the policy extracts."""
