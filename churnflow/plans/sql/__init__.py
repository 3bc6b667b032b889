"""Reference SQL, one file per query, named after the query it restates.

Each file states in plain SQL over the named tables what its query returns,
so tests can compare the Spark job with an independent engine.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
