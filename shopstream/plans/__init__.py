"""Named jobs over a folder of input tables.

Each function takes ``(spark, tables_dir, **parameters)``, reads the tables it
needs from ``tables_dir`` and returns the result as a lazy DataFrame.
"""

DEFAULT_DAY = "2025-12-10"
DEFAULT_KEYWORD = "red widget"
DEFAULT_CUT = "2025-12-10 12:00:00"
