"""playlens: catalogue analytics for a store of video games, on Spark.

The library is a set of DataFrame-to-DataFrame operators (``operators``,
``functions``), table readers and writers (``sources``), report jobs that
compose them (``plans``) and a streaming price job (``streaming``).  Every job
function takes ``(spark, root)``, where ``root`` is the folder holding the raw
tables as Parquet, and returns a lazy DataFrame.
"""

__version__ = "0.1.0"
