"""Predefined queries. Each takes a SparkSession and a data directory and returns a DataFrame.

Queries that run a batch or streaming job write to a new scratch directory and read the result back from it. To keep the
output, call the job in ``seesaw.jobs`` or ``seesaw.streaming`` with your own output directory. The ``sql`` directory
contains equivalent DuckDB SQL for the deterministic queries.
"""

from datetime import date

# Default as-of date, which the queries treat as today.
AS_OF = date(2024, 3, 15)
