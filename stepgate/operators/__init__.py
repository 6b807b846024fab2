"""DataFrame operators that do not require a config table."""
