"""Column expressions for cleaning, masking, numerals, dates and quality checks.

Each function takes Columns (or column names) and returns a Column built from
Spark's own expressions, so rules chain inside one projection and run in generated
code with no Python in the data path.
"""
