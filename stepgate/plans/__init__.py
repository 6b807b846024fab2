"""Execution of config-driven jobs and static analysis of config tables."""
