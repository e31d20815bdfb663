SELECT path, mode, "call", occurrences FROM script_calls
