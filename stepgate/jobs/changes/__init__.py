"""Jobs that process corrections and change data capture (CDC) feeds."""
