"""DataFrame operators: cleaning, indicators, reports, checks and analytics."""
