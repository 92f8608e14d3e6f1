"""DataFrame operators: preparation, splitting, scoring, metrics and message handling."""
