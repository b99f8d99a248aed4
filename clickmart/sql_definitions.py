"""Plain SQL statements of what the queries return.

Each ``<query>.sql`` file beside the module that computes the query states
its result as one SELECT over the input tables, registered as views under
their own names (``event_log``, ``event_feed``, ``csv_batches``, ...). The
statements are written for an embedded analytical SQL engine and serve as an
independent statement of each query's meaning: the tests run them next to
the Spark jobs and compare the results.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_FOLDERS = [_PACKAGE / "operators", _PACKAGE / "plans", _PACKAGE / "sources"]


def sql_by_query() -> dict[str, str]:
    """Query name to SQL text, for every query that has a statement."""
    found = {}
    for folder in _FOLDERS:
        for path in sorted(folder.glob("*.sql")):
            found[path.stem] = path.read_text()
    return found
