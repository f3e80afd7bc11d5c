"""DataFrame operators.  Each takes DataFrames (and plain parameters) and returns a lazy
DataFrame; nothing here writes or collects."""
