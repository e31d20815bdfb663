"""Entry points that read inputs, run an analysis and write its results."""
