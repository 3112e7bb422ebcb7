"""Table-level operators: DataFrame in, DataFrame out, no action run while building."""
