"""Jobs for static analysis of a large config table."""
