"""Jobs that run configured pipelines and steps end to end."""
