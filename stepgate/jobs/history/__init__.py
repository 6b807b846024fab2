"""Jobs that analyze run history."""
