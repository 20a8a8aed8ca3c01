"""Readers for the claim feed, policy extracts, logs, configuration and seed copies."""

from laminar.sources.tables import (
    CLAIMS_SCHEMA,
    POLICIES_SCHEMA,
    read_claims,
    read_declared,
    read_policies,
    read_table,
)

__all__ = ["CLAIMS_SCHEMA", "POLICIES_SCHEMA", "read_claims", "read_declared", "read_policies", "read_table"]
