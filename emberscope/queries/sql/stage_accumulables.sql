SELECT log_id, line_no, position, stage_id, attempt, accumulator_id, name, value FROM metrics
