"""Parse, validate and repair stored feeds: a ``feed_id`` and a JSON ``body`` of daily objects.

A body that is not a single JSON array of objects is unreadable. An object's date comes from its
``date`` field, falling back to ``data``, the field name that the web page reads. Each feed is one
row, so all operations are row-local and need no shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date, datetime, time, timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    date_from_unix_date,
    date_sub,
    datediff,
    dayofmonth,
    dayofweek,
    explode,
    flatten,
    floor,
    forall,
    get,
    inline,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    transform,
    trunc,
    try_element_at,
    unix_date,
    when,
    zip_with,
)

from newstide.functions.fields import evaluate_once, let
from newstide.functions.json_text import (
    json_elements,
    extract_json_fields,
    serialize_json_value,
    extract_json_string,
    parse_json_value,
    list_entry,
)
from newstide.functions.times import iso_day
from newstide.operators.timeline import build_timeline_columns, get_topic_at
from newstide.schema import DEFAULT_TOP_K

# Maps each time axis step, in days, to a predicate for the dates that get a tick.
TICK_STEPS = {
    1: lambda day: lit(True),
    2: lambda day: dayofmonth(day) % 2 == 1,
    7: lambda day: dayofweek(day) == 1,
    30: lambda day: day == trunc(day, "month"),
    90: lambda day: day == trunc(day, "quarter"),
    365: lambda day: day == trunc(day, "year"),
}


def _parse_feed_objects(
    feeds: DataFrame, result_fields: Sequence[str] = ("result",)
) -> DataFrame:
    """Parse each feed's body into ``objects`` with validated dates, or null if it is unreadable.

    An object's ``result`` is taken from the first of ``result_fields`` that holds an array.
    """

    def parse_object(source: Column, index: Column) -> Column:
        def build_struct(fields: Column) -> Column:
            entries = coalesce(*[json_elements(fields[name]) for name in result_fields])
            return struct(
                iso_day(
                    extract_json_string(coalesce(fields["date"], fields["data"]))
                ).alias("date"),
                index.alias("index"),
                (fields["date"].isNull() & fields["data"].isNotNull()).alias(
                    "named_data"
                ),
                transform(entries, list_entry).alias("result"),
                source.alias("source"),
            )

        return let(
            extract_json_fields(source, "date", "data", *result_fields), build_struct
        )

    def parse_objects(elements: Column) -> Column:
        is_readable = forall(elements, lambda element: element.startswith("{"))
        return when(is_readable, transform(elements, parse_object))

    parsed = let(let(parse_json_value(col("body")), json_elements), parse_objects)
    return feeds.select("feed_id", "body", evaluate_once(parsed).alias("objects"))


def extract_feed_days(feeds: DataFrame) -> DataFrame:
    """Return one row per feed and valid date, with the ``result`` of that date's last object.

    ``next_date`` is the next date in the feed, or null for the last one. ``span`` is the number of
    days between the feed's first and last dates.
    """
    dated_objects = F.filter("objects", lambda item: item["date"].isNotNull())
    sorted_days = _parse_feed_objects(feeds).select(
        "feed_id", sort_array(dated_objects).alias("day")
    )
    dates = col("day.date")
    with_next_date = sorted_days.select(
        "feed_id",
        "day",
        F.slice(dates, 2, array_size(dates)).alias("next_date"),
        datediff(array_max(dates), array_min(dates)).alias("span"),
    )
    return (
        with_next_date.select("feed_id", "span", inline(arrays_zip("day", "next_date")))
        .select("feed_id", "day.date", "day.result", "next_date", "span")
        .where(~col("date").eqNullSafe(col("next_date")))
    )


def _build_feed_calendar(feeds: DataFrame) -> DataFrame:
    """Return one row per feed and calendar day in its range; ``result`` is null on missing days."""
    gap_end = coalesce(date_sub("next_date", 1), "date")
    days = extract_feed_days(feeds).withColumn(
        "day", explode(sequence("date", gap_end))
    )
    return days.select(
        "feed_id",
        col("day").alias("date"),
        when(col("day") == col("date"), col("result")).alias("result"),
        "span",
    )


def flatten_feed_entries(feeds: DataFrame) -> DataFrame:
    """Return one row per feed, date and list entry, with the entry's stored ``position``."""
    entries = extract_feed_days(feeds).select(
        "feed_id", "date", posexplode("result").alias("index", "entry")
    )
    return entries.select(
        "feed_id",
        "date",
        (col("index") + 1).alias("position"),
        "entry.topic",
        "entry.count",
    )


def build_feed_timelines(feeds: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Build each feed's timeline: every calendar day in its range with the first k topics."""
    return _build_feed_calendar(feeds).select(
        "feed_id", *build_timeline_columns(col("result"), k)
    )


def _choose_tick_step(visible_days: Column, num_ticks: int) -> Column:
    """Choose the step that comes closest, by ratio, to giving the range ``num_ticks`` ticks."""
    # Below the geometric mean of two adjacent steps, the shorter step is closer.
    target = visible_days / num_ticks
    candidates = [
        when(target * target < low * high, low) for low, high in pairwise(TICK_STEPS)
    ]
    return coalesce(*candidates, lit(max(TICK_STEPS)))


def _is_tick(day: Column, step: Column) -> Column:
    return coalesce(
        *[when(step == days, predicate(day)) for days, predicate in TICK_STEPS.items()]
    )


def build_axis_ticks(feeds: DataFrame, num_ticks: int = 10) -> DataFrame:
    """Return about ``num_ticks`` evenly spaced dates per feed, each with its top topic."""
    return (
        _build_feed_calendar(feeds)
        .withColumn(
            "step_days", evaluate_once(_choose_tick_step(col("span"), num_ticks))
        )
        .where(_is_tick(col("date"), col("step_days")))
        .select(
            "feed_id",
            "date",
            "step_days",
            get_topic_at(col("result"), 0).alias("top_topic"),
        )
    )


def _build_range_view(start: Column, end: Column, num_ticks: int, k: int) -> Column:
    """Build an array of ``date, step_days, topics``, one per tick of a range in epoch days."""

    def build_ticks(step: Column) -> Column:
        def build_tick(day: Column) -> Column:
            day_objects = F.filter("objects", lambda item: item["date"] == day)
            last = try_element_at(day_objects, lit(-1))
            topics = let(
                last["result"],
                lambda entries: array(*[get_topic_at(entries, n) for n in range(k)]),
            )
            return struct(
                day.alias("date"), step.alias("step_days"), topics.alias("topics")
            )

        epoch_days = F.filter(
            sequence(floor(start), floor(end)), lambda day: day >= start
        )
        days = transform(epoch_days, lambda day: date_from_unix_date(day.cast("int")))
        return transform(F.filter(days, lambda day: _is_tick(day, step)), build_tick)

    return let(_choose_tick_step(end - start, num_ticks), build_ticks)


def _to_epoch_days(value: date | datetime) -> float:
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return (value.replace(tzinfo=None) - datetime(1970, 1, 1)) / timedelta(days=1)


def build_zoomed_view(
    feeds: DataFrame,
    range_start: date | datetime,
    range_end: date | datetime,
    num_ticks: int = 10,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return ``feed_id, date, step_days, topics`` for each tick the page shows in a visible range.

    The step is chosen to give about ``num_ticks`` ticks. Ticks on days missing from the feed are
    blank.
    """
    start = _to_epoch_days(range_start)
    end = _to_epoch_days(range_end)
    if end < start:
        raise ValueError("the range must not end before it starts")
    readable = _parse_feed_objects(feeds).where(col("objects").isNotNull())
    return readable.select(
        "feed_id", inline(_build_range_view(lit(start), lit(end), num_ticks, k))
    )


def build_zoom_panes(
    feeds: DataFrame,
    zoom_levels: Sequence[int] = (2, 4, 8),
    num_ticks: int = 10,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Split each feed's date range into ``zoom`` equal panes and build the view of each one."""
    first, last = (
        unix_date(bound_fn("objects.date")) for bound_fn in (array_min, array_max)
    )

    def build_panes(zoom: Column) -> Column:
        def build_pane(pane_number: Column) -> Column:
            start, end = (
                first + (last - first) * n / zoom
                for n in (pane_number - 1, pane_number)
            )
            view = _build_range_view(start, end, num_ticks, k)
            return struct(
                zoom.alias("zoom"), pane_number.alias("pane"), view.alias("view")
            )

        return transform(sequence(lit(1), zoom), build_pane)

    views = inline(flatten(transform(lit(list(zoom_levels)), build_panes)))
    by_pane = _parse_feed_objects(feeds).select("feed_id", views)
    return by_pane.select("feed_id", "zoom", "pane", inline("view"))


def _has_rising_count(entries: Column) -> Column:
    increases = zip_with(
        entries,
        F.slice(entries, 2, array_size(entries)),
        lambda entry, next_entry: next_entry["count"] > entry["count"],
    )
    return array_contains(increases, True)


def validate_feeds(feeds: DataFrame) -> DataFrame:
    """Return one row per feed with its date range and counts of objects the page would misread."""

    def count_objects(predicate: Callable[[Column], Column]) -> Column:
        return array_size(F.filter("objects", predicate))

    days = array_compact("objects.date")
    return _parse_feed_objects(feeds).select(
        "feed_id",
        col("objects").isNotNull().alias("readable"),
        array_size("objects").alias("objects"),
        count_objects(lambda item: item["named_data"]).alias("named_data"),
        count_objects(lambda item: item["date"].isNull()).alias("bad_days"),
        count_objects(lambda item: item["result"].isNull()).alias("no_result"),
        count_objects(lambda item: _has_rising_count(item["result"])).alias("unsorted"),
        (array_size(days) - array_size(array_distinct(days))).alias("repeated_days"),
        array_min(days).alias("first_day"),
        array_max(days).alias("last_day"),
    )


def _sort_by_count(entries: Column) -> Column:
    """Stable-sort entries by descending count. Entries with a null count keep their position."""

    def add_sort_key(entry: Column, index: Column) -> Column:
        topic = coalesce(entry["topic"], lit("")).alias("topic")
        payload = struct(topic, entry["count"].alias("count")).alias("entry")
        return struct(
            entry["count"].alias("count"), (-index).alias("earliness"), payload
        )

    def assign_position(slot: Column, item: Column) -> Column:
        return struct(
            slot["earliness"].alias("earliness"), item["entry"].alias("entry")
        )

    def sort_items(items: Column) -> Column:
        with_count = F.filter(items, lambda item: item["count"].isNotNull())
        no_count = F.filter(items, lambda item: item["count"].isNull())
        reordered = zip_with(
            with_count, sort_array(with_count, asc=False), assign_position
        )
        return sort_array(
            concat(reordered, zip_with(no_count, no_count, assign_position)), asc=False
        )["entry"]

    return coalesce(let(transform(entries, add_sort_key), sort_items), array())


def repaired_feeds(feeds: DataFrame, day_field: str = "data") -> DataFrame:
    """Return ``feed_id``, a ``body`` the page can render (null if unreadable), and ``set_aside``.

    The body has one object per valid date, in ascending order, with the date under ``day_field``.
    Each day's list, whether stored as ``result`` or ``results``, keeps all entries and is sorted by
    count; a missing topic becomes ``''``. Each rejected object, or the body of an unreadable feed,
    is recorded in ``set_aside`` as ``position, reason, text``.
    """

    def get_reject_reason(day: Column, index: Column) -> Column:
        is_duplicate = day["date"] == get("days", index + 1)["date"]
        return when(day["date"].isNull(), "bad_day").when(is_duplicate, "repeated_day")

    def normalize_day(day: Column) -> Column:
        return struct(
            day["date"].alias(day_field), _sort_by_count(day["result"]).alias("result")
        )

    def build_rejection(position: Column, reason: Column, text: Column) -> Column:
        return struct(
            position.alias("position"), reason.alias("reason"), text.alias("text")
        )

    def reject_if_invalid(day: Column, index: Column) -> Column:
        reason = get_reject_reason(day, index)
        text = serialize_json_value(day["source"])
        return when(reason.isNotNull(), build_rejection(day["index"] + 1, reason, text))

    valid_days = F.filter(
        "days", lambda day, index: get_reject_reason(day, index).isNull()
    )
    rejected_days = array_compact(transform("days", reject_if_invalid))
    rejected_body = array(
        build_rejection(lit(None).cast("int"), lit("unreadable"), col("body"))
    )
    sorted_days = evaluate_once(sort_array("objects"))
    return (
        _parse_feed_objects(feeds, ("result", "results"))
        .withColumn("days", sorted_days)
        .select(
            "feed_id",
            to_json(
                transform(valid_days, normalize_day), {"ignoreNullFields": "true"}
            ).alias("body"),
            coalesce(rejected_days, rejected_body).alias("set_aside"),
        )
    )
