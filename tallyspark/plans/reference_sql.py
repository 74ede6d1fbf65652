"""Reference SQL kept beside the jobs.

Some jobs carry a plain SQL statement of what they compute, written for an
embedded engine over the same stored tables (registered as views under their
table names).  The test suite runs it and compares the answers with the
Spark job.
"""

from __future__ import annotations

from importlib import resources


_SHARED = "-- with:"


def _read(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(package: str, name: str) -> str:
    """The statement in ``<name>.sql`` stored in ``package``.

    A file may start with ``-- with: <shared>``: the common table
    expressions of ``<shared>.sql`` (in the same package) are then placed in
    front of it, so several statements can share one definition of the
    cleaned rows.  The rest of the file is a final SELECT, optionally
    preceded by ``, name AS (...)`` for more expressions.
    """
    text = _read(package, name)
    first, _, rest = text.partition("\n")
    if not first.startswith(_SHARED):
        return text
    shared = _read(package, first[len(_SHARED):].strip())
    return f"WITH {shared.strip()}\n{rest}"
