"""Named analyses over a folder of rating tables.

Each public function here takes ``(spark, data_dir)`` plus keyword
parameters and returns a DataFrame.  Where a plain SQL statement states the
same result, it sits beside the function as a ``*_SQL`` constant over views
named ``users``, ``movies``, ``ratings`` and ``dat_lines``.
"""
