"""Built-in jobs over a directory of Parquet source tables, called as `job(spark, data_dir)`.

Jobs that persist tables return the data they wrote. Unless given a `location`, they write to a new
workspace under the directory set in `spark.checkpoint.dir`.
"""

from datetime import datetime

# Default as-of timestamp for these jobs: the time the source snapshot was taken.
SNAPSHOT_TIME = datetime(2025, 5, 31, 12, 0)

# Default timestamp of the previous warehouse run, which received the latest doctor extract.
PREVIOUS_RUN_TIME = datetime(2025, 2, 28, 12, 0)
