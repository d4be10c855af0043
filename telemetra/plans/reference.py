"""Reference SQL (DuckDB dialect) stating what each job returns.

Each `sql/<name>.sql` file computes one job's result directly over the input
tables registered as views under their own names. Shared pieces (parsed
messages, accepted readings, sensor metadata, current stored summaries) are
written once and pulled in with `{{piece}}`. The tests run these
statements and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
_PIECE = re.compile(r"\{\{(\w+)\}\}")

# Building blocks that are not jobs on their own.
PIECES = {"parsed_messages", "accepted_readings", "detail_rows", "sensor_meta",
          "meta_lines_parsed", "summary_current"}


def reference_sql(name: str) -> str:
    """The complete statement for `name`, with every `{{piece}}` expanded."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    return _PIECE.sub(lambda m: reference_sql(m.group(1)), text).strip()


def reference_names() -> list[str]:
    """Jobs that have a reference statement."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem not in PIECES)
