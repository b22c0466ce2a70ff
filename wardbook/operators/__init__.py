"""Reusable DataFrame operators: key cuts, audits, rule chains, hierarchy climbing."""
