"""Built-in reports. Each takes a SparkSession and a data directory, and returns a DataFrame.

Reports that persist tables, a model or a streaming checkpoint also take an ``output`` directory,
which defaults to a new one under ``spark.checkpoint.dir``. Reusing the directory resumes a stream
from its checkpoint. Where a report can be expressed in plain SQL, an equivalent DuckDB query is
defined next to it as a reference for the tests.
"""

REPORT_MODULES = (
    "feed",
    "messages",
    "statuses",
    "word_lists",
    "features",
    "classifiers",
    "evaluation",
    "unlabeled",
    "embeddings",
    "live",
)
