"""DataFrame-in, DataFrame-out operators: staging, dimensions, facts, marts,
history, checks, rules, quality scores, monitors and metrics."""
