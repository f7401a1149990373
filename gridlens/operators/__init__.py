"""DataFrame operators: staging, dimensions, facts, reports and market analytics."""
