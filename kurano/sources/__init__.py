"""Reading source tables, the landed CSV order feed, and writing tables."""
