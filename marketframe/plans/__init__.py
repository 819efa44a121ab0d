"""Jobs over a folder of landed tables.

Each public function takes ``(spark, root)``, reads the tables it needs from
``root`` and returns a DataFrame.  Jobs that publish (stores, run markers)
write under the session's checkpoint folder and return what they read back.
Where a job's result can be stated in plain SQL, the SQL sits beside it as a
constant named for what it computes; the tests run it in DuckDB over the same
tables and compare.
"""
