"""Ready-to-run jobs over a folder of Parquet tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the
tables it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and
returns its result lazily.  Jobs with a sink write below the session's shared
checkpoint folder and return what they wrote, read back.  Where a job's result
can be stated in SQL, ``sql/<job>.sql`` holds that statement over the same
tables; the tests compare the two.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement that states what job ``name`` returns, if any."""
    f = resources.files("releval.jobs").joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def all_result_sql() -> dict[str, str]:
    """Every SQL statement kept beside the jobs, by file name."""
    d = resources.files("releval.jobs").joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in d.iterdir() if p.name.endswith(".sql")}
