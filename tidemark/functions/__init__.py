"""Column expressions shared by the cleaning, analytics and acquisition jobs.

Everything here builds :class:`pyspark.sql.Column` objects from built-in
Spark functions, so the work stays inside the JVM and whole-stage codegen.
"""

from tidemark.functions.text import (
    strict_double,
    strict_int,
    table_name_of,
    trim_spaces,
)

__all__ = ["strict_double", "strict_int", "table_name_of", "trim_spaces"]
