"""finflow: Spark-native analytics for a development-finance project portfolio.

Projects ("activities"), the money committed to them and the money paid out are
read as Spark DataFrames; every report is a lazy DataFrame built from built-in
Spark SQL expressions, so the same code runs on a laptop or on a cluster.

Sub-packages:
    sources    - reading and validating the portfolio tables
    functions  - column expressions (date parsing, periods, safe arithmetic, map tiles)
    operators  - reusable DataFrame -> DataFrame building blocks
    plans      - the report jobs, one function per dashboard table
    streaming  - incremental versions of the jobs over arriving files
"""

__version__ = "0.1.0"
