"""Jobs over a folder of tables: each function takes (spark, data_dir) and returns a DataFrame.

They compose the operators in ``steward.operators`` and ``steward.functions`` over the
driving-school supervision tables. Where a job's result can be stated in plain SQL,
the SQL sits beside it as a constant named ``<JOB>_SQL``; the tests compare the two.
"""
