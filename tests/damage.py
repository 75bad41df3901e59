"""Create a corrupted copy of a feed directory. All corruption is synthetic and exists only for the tests.

Any value at any nesting depth may be nulled or replaced, except record IDs, owner IDs and arrival times.
Arrival times are truncated to six-hour buckets to produce many ties.
"""

from __future__ import annotations

import base64
import json
import math
import random
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from daytrail.sources.feeds import ALL_FEEDS, HEALTH_UPLOADS, Feed

_REQUIRED_FIELDS = ("user_id", "host_id", "kind", "cached_at", "expires_at")
_JSON_REPLACEMENTS = (None, True, 7, -0.5, "12", "", {}, [])
_CSV_CELL_REPLACEMENTS = (
    "",
    " ",
    '"',
    '"a,""b"""',
    "1e3",
    "+2.50",
    "x\ry",
    "2026-02-10 10:00",
    "Date",
)


def write_corrupted_copy(source: str, target: Path, seed: int = 0) -> None:
    for feed in ALL_FEEDS:
        table = pq.read_table(Path(source) / f"{feed.name}.parquet")
        rows = [
            _corrupt_row(row, feed, random.Random(f"{seed}/{row[feed.id_column]}"))
            for row in table.to_pylist()
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target / f"{feed.name}.parquet"
        )


def _corrupt_row(row: dict[str, Any], feed: Feed, rng: random.Random) -> dict[str, Any]:
    """Corrupt a row in place. ``rng`` is seeded per row ID, so duplicate rows remain identical."""
    for name, value in row.items():
        if name == feed.arrival:
            row[name] = value.replace(
                hour=value.hour // 6 * 6, minute=0, second=0, microsecond=0
            )
        elif name == "body":
            row[name] = (
                _corrupt_upload(value, rng)
                if feed is HEALTH_UPLOADS
                else _corrupt_body(value, rng)
            )
        elif name not in (feed.id_column, *_REQUIRED_FIELDS):
            row[name] = _corrupt_value(value, rng)
    return row


def _corrupt_value(value: Any, rng: random.Random) -> Any:
    draw = rng.random()
    if draw < 0.015:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(field, rng) for name, field in value.items()}
    if isinstance(value, list):
        return (
            []
            if draw < 0.03
            else [_corrupt_value(item, rng) for item in value + value[: draw < 0.1]]
        )
    if draw < 0.03 and isinstance(value, str):
        return rng.choice(["", value.upper(), f" {value}", f"{value}\n"])
    if draw < 0.03 and isinstance(value, float):
        return rng.choice([math.nan, math.inf, -value, value + 0.5])
    return -value if draw < 0.03 and type(value) is int else value


def _corrupt_body(body: str | None, rng: random.Random) -> str | None:
    try:
        document = json.loads(body or "")
    except ValueError:
        return body
    return (
        json.dumps(_corrupt_json(document, rng))
        + rng.choices(["", " \n", "}", " x"], [94, 2, 2, 2])[0]
    )


def _corrupt_json(value: Any, rng: random.Random) -> Any:
    if rng.random() < 0.02:
        return rng.choice(_JSON_REPLACEMENTS)
    if isinstance(value, dict):
        return {
            key if rng.random() > 0.02 else key.upper(): _corrupt_json(v, rng)
            for key, v in value.items()
        }
    return (
        [_corrupt_json(item, rng) for item in value]
        if isinstance(value, list)
        else value
    )


def _corrupt_upload(body: str | None, rng: random.Random) -> str | None:
    try:
        text = base64.b64decode(body or "=", validate=True).decode()
    except ValueError:
        return body
    cells = text.split(",")
    if rng.random() < 0.4:
        cells[rng.randrange(min(len(cells), 80))] = rng.choice(_CSV_CELL_REPLACEMENTS)
    return base64.b64encode(",".join(cells).encode()).decode()
