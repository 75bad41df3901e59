"""Test data builders and helpers. All people, devices, places and readings in the tests are synthetic."""

from __future__ import annotations

import base64
import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from daytrail.operators.columns import create_report_df
from daytrail.sources.feeds import ALL_FEEDS, Feed

Record = dict[str, Any]

# Sentinel that omits a key from a JSON body, whereas None serializes as null.
ABSENT = object()


def at(text: str) -> datetime:
    """The UTC instant of a text such as ``2026-02-03 10:00``."""
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    names = StructType.fromDDL(schema).names
    return create_report_df(
        spark, [dict(zip(names, row, strict=True)) for row in rows], schema
    )


def values(df: DataFrame, *columns: str) -> list[tuple[Any, ...]]:
    """Collect the given columns, or all, as sorted tuples. Timestamps are UTC regardless of the system time zone."""
    selected_df = df.select(*columns) if columns else df
    names = [f"column_{index}" for index in range(len(selected_df.columns))]
    table = (
        selected_df.toDF(*names).repartition(1).sortWithinPartitions(*names).toArrow()
    )
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def evaluate(
    spark: SparkSession,
    function: Callable[[Column], Column],
    inputs: Iterable[str | None],
) -> dict:
    """Apply a column function to each input string and return the results keyed by input."""
    df = create_df(spark, [(text,) for text in inputs], "text string").repartition(1)
    table = df.select("text", function(F.col("text")).alias("result")).toArrow()
    return dict(
        zip(table["text"].to_pylist(), table["result"].to_pylist(), strict=True)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle bytes written by its tasks."""
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorList(True).head().totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def incompressible_text(seed: Column, length: int) -> Column:
    """Generate a pseudorandom string that resists shuffle compression."""
    hashes = F.transform(
        F.sequence(F.lit(1), F.lit(length // 64)),
        lambda n: F.sha2(F.concat_ws("/", seed, n), 256),
    )
    return F.array_join(hashes, "")


def make_feed_table(feed: Feed, records: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(
        list(records), schema=to_arrow_schema(StructType.fromDDL(feed.schema))
    )


def write_feeds(directory: Path, records: Mapping[str, list[Record]]) -> None:
    for feed in ALL_FEEDS:
        pq.write_table(
            make_feed_table(feed, records.get(feed.name, [])),
            directory / f"{feed.name}.parquet",
        )


def _drop_absent_fields(fields: Record) -> Record:
    return {name: value for name, value in fields.items() if value is not ABSENT}


def make_request(
    request_id: int, body: Any, received: str = "2026-02-04 06:00", user_id: int = 1
) -> Record:
    """Build a pushed request. The body is serialized as JSON unless it is a string or None."""
    serialized_body = (
        body if body is None or isinstance(body, str) else json.dumps(body)
    )
    return {
        "request_id": request_id,
        "user_id": user_id,
        "received_at": at(received),
        "body": serialized_body,
    }


def point(
    time: Any = "2026-02-03T10:00:00Z",
    lat: Any = 45.5,
    lng: Any = 9.5,
    **properties: Any,
) -> Record:
    fields = _drop_absent_fields(
        {"timestamp": time, "device_id": "phone", **properties}
    )
    return {
        "type": "Feature",
        "geometry": {"type": "Point", "coordinates": [lng, lat]},
        "properties": fields,
    }


def batch(
    request_id: int, *points: Any, received: str = "2026-02-04 06:00", user_id: int = 1
) -> Record:
    return make_request(request_id, {"locations": list(points)}, received, user_id)


def make_compressible_batches(count: int, body_bytes: int) -> list[Record]:
    """Build GPS batches with the same arrival time and highly compressible bodies."""
    return [
        make_request(n, {"locations": [], "trip": "x" * body_bytes})
        for n in range(count)
    ]


def make_cache_entry(
    geohash: str,
    address: str | None,
    expires: str = "2026-03-20",
    components: Any = None,
) -> Record:
    return {
        "geohash": geohash,
        "coordinates": {"lat": 1.0, "lng": 2.0},
        "geocoding_data": {
            "formatted_address": address,
            "place_id": "place",
            "address_components": components,
        },
        "cached_at": at("2026-02-01"),
        "expires_at": at(expires),
    }


def play(
    played_at: str | None,
    song_id: str | None = "song",
    artists: Sequence[str] = ("a",),
    **track: Any,
) -> Record:
    album = {
        "name": "Album",
        "release_date": "2020",
        "available_markets": ["AA", "BB"],
        "album_type": "album",
        "total_tracks": 9,
    }
    artist_records = [{"id": artist, "name": artist.upper()} for artist in artists]
    defaults = {
        "name": "Song",
        "duration_ms": 180_000,
        "popularity": 50,
        "explicit": False,
        "album": album,
    }
    return {
        "played_at": played_at,
        "track": {"id": song_id, "artists": artist_records, **defaults, **track},
    }


def make_play_fetch(
    fetch_id: int, fetched: str, *items: Record | None, user_id: int = 1
) -> Record:
    return {
        "fetch_id": fetch_id,
        "user_id": user_id,
        "fetched_at": at(fetched),
        "played_items": list(items),
    }


def make_artist(
    fetch_id: int,
    fetched: str,
    genres: Any,
    artist_id: str | None = "a",
    name: str | None = "A",
) -> Record:
    artist_fields = {"artist_id": artist_id, "artist_name": name}
    return {
        "fetch_id": fetch_id,
        "fetched_at": at(fetched),
        "genres": genres,
        **artist_fields,
    }


def make_game_details() -> Record:
    return {
        "title_id": "game",
        "details": [{"default_product": {"release_date": "2020-01-01"}}],
    }


def make_game_total(seconds: float) -> Record:
    timestamps = dict.fromkeys(
        ("first_played_date_time", "last_played_date_time"), "2026-01-01T10:00:00Z"
    )
    return {"title_id": "game", "play_duration": seconds, **timestamps}


def make_code_event(
    record_id: int, event_type: str | None, payload: Record | None = None, **fields: Any
) -> Record:
    defaults = {
        "user_id": 1,
        "fetched_at": at("2026-02-17 00:05"),
        "event_id": f"e{record_id}",
        "created_at": "2026-02-16T10:00:00Z",
        "repo": {"name": "team/tool"},
    }
    return {
        "record_id": record_id,
        "event_type": event_type,
        "payload": payload,
        **defaults,
        **fields,
    }


def make_code_lookup(
    lookup_id: int, kind: str, fetched: str = "2026-02-17 00:10", **fields: Any
) -> Record:
    defaults = {"repository": "team/tool", "http_status": 200}
    return {
        "lookup_id": lookup_id,
        "kind": kind,
        "fetched_at": at(fetched),
        **defaults,
        **fields,
    }


def make_phone_report(
    seconds: Any, updated_at: Any = "Feb 16, 2026 at 4:12 PM", **fields: Any
) -> Record:
    return _drop_absent_fields(
        {
            "device_id": "phone",
            "updated_at": updated_at,
            "usage_seconds": seconds,
            **fields,
        }
    )


def make_desktop_report(hour: int, *apps: tuple[Any, Any], **fields: Any) -> Record:
    data = [
        _drop_absent_fields({"bundle_id": bundle_id, "total_usage_seconds": seconds})
        for bundle_id, seconds in apps
    ]
    time_fields = {
        "usage_date": "2026-02-16",
        "updated_at": f"2026-02-16T{hour:02d}:00:00+00:00",
    }
    return _drop_absent_fields(
        {
            "device_type": "mac",
            "device_id": "desk",
            "data": data,
            **time_fields,
            **fields,
        }
    )


def wrap_form_data(*lines: str, closed: bool = True) -> str:
    """Wrap CSV lines in a multipart/form-data upload body."""
    header_lines = [
        "--Boundary-1",
        'Content-Disposition: form-data; name="export"',
        "Content-Type: text/csv",
        "",
    ]
    return "\r\n".join(
        [*header_lines, *lines, *(["", "--Boundary-1--", ""] if closed else [])]
    )


def make_upload(
    request_id: int,
    content: str | bytes,
    data_type: str | None = "health",
    received: str = "2026-02-17 09:00",
) -> Record:
    body = base64.b64encode(
        content.encode() if isinstance(content, str) else content
    ).decode()
    return {**make_request(request_id, body, received), "data_type": data_type}


def session(
    session_id: int,
    start: str,
    seconds: float,
    app: str | None = "org.editor",
    **fields: Any,
) -> Record:
    start_s = (at(start) - at("2001-01-01")).total_seconds()
    defaults = {
        "user_id": 1,
        "host_id": 1,
        "synced_at": at("2026-03-01"),
        "stream_name": "/app/usage",
    }
    bounds = {"start_s": start_s, "end_s": start_s + seconds}
    return {
        "session_id": session_id,
        "value_string": app,
        **bounds,
        **defaults,
        **fields,
    }
