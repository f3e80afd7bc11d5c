"""End-to-end jobs over a folder of tables.

Each public function here takes a SparkSession and the folder that holds the shop's
tables (one ``<table>.parquet`` per table) plus keyword parameters with sensible
defaults, reads what it needs with the declared schemas, and returns a DataFrame.  Jobs
that change tables also write a new version of them into a versioned store.

Where a job's result can be stated in plain SQL, the statement sits beside its module as a
``.sql`` file of the same subject; ``reference_sql(name)`` returns it.  The statements read
the tables as views named after them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL statement stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
