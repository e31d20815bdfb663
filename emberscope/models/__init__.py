"""Models trained on query, stage and task costs."""
