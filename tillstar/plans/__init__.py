"""The retail warehouse built from the operators: loads, reports, checks and jobs."""
