"""lineworks: batch and streaming analytics over line-oriented text on Spark.

Line tables hold one row per text line (``file_id``, ``byte_offset``,
``line``) plus a listing of the files they came from (``input_files``).
The package turns them into word counts, length statistics, regex-keyed
deduplications, record filters, total sorts and their streaming and
incremental forms, using built-in Spark SQL functions throughout.
"""

__version__ = "0.1.0"
