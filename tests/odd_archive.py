"""Builders for small archives of malformed and edge-case data. All text is synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

from tests.support import line, names, record, utc, write_archive

COMMON_TOPICS = [f"Topic {letter}" for letter in "ABCDEFGHIJKLMN"]
EDGE_CASE_TOPICS = [
    "topic a",
    "Topic  A",
    " Topic A",
    "Topic A",
    "Café",
    "Café",
    "CAFÉ",
    "Why; not",
    '"Quoted',
    "Back\\slash",
    "Carriage\rreturn",
    "NULL",
    " ",
    "～",
    "\U0001d11e",
]
EDGE_CASE_ITEMS = [
    "",
    ",",
    ",40",
    "Bare",
    "Comma, Inc,7",
    "Huge,12345678901",
    "Garbled,4x",
    "Minus,-3",
]
INVALID_TIMES = [
    None,
    "",
    "2020012",
    "20200123",
    "2020-01-23",
    " 20200123120000",
    "20200123120000000",
    "20209999000000",
    "20190229000000",
    "20200123240000",
    "20200123120060",
    "00000101000000",
    "٢٠٢٠0123120000",
]
DAYS = [
    "2019-12-30",
    "2019-12-31",
    "2020-01-01",
    "2020-01-23",
    "2020-01-31",
    "2020-03-08",
]
OUTLETS = [None, "", "A.EXAMPLE", *(f"{letter}.example" for letter in "abcdefghi")]
LOCATIONS = [
    None,
    "",
    "1#Here",
    "1#Here#xa#r;1#There#XA;1#Far##r",
    ";;2#Else#XB#r#1#2#f;",
]
TONES = [
    None,
    "",
    "n/a",
    "NaN,1",
    "-1.5,2",
    "3",
    "-0.0,1",
    "1.,2",
    "+2,1",
    "1e3,1",
    "0.25,",
]
FILE_NAMES = [
    "20191231000000.gkg.csv",
    "20200123120000.gkg.csv",
    "20200131180000.gkg.csv",
    "202001 a:b/c.gkg.csv",
    "20200101000000.GKG.CSV",
    "_hidden.gkg.csv",
    "x",
]


def _make_name_list(rng: random.Random) -> str | None:
    if rng.random() < 0.06:
        return rng.choice([None, "", ";"])
    topics = rng.choices(
        COMMON_TOPICS, range(len(COMMON_TOPICS), 0, -1), k=rng.randint(1, 5)
    )
    topics += rng.sample(EDGE_CASE_TOPICS, rng.randint(0, 2)) + [
        f"Rare {rng.randrange(300)}"
    ]
    items = names(*topics).split(";") + rng.sample(EDGE_CASE_ITEMS, rng.randint(0, 2))
    rng.shuffle(items)
    return ";".join(items)


def make_edge_case_records(size: int = 400, seed: int = 1) -> list[dict]:
    """Generate records with invalid timestamps, edge-case names, duplicate IDs and rows, and late arrivals."""
    rng, rows = random.Random(seed), []
    for _ in range(size):
        event_time = utc(rng.choice(DAYS)) + timedelta(
            hours=rng.choice([0, 2, 6, 12, 18, 23])
        )
        event_time += timedelta(seconds=rng.choice([0, 0, 1, 3599]))
        serial = rng.randrange(size // 4)
        valid_id = f"2020010{serial % 3}000000-{serial}"
        rows.append(
            record(
                (
                    f"{event_time:%Y%m%d%H%M%S}"
                    if rng.random() < 0.88
                    else rng.choice(INVALID_TIMES)
                ),
                _make_name_list(rng),
                record_id=rng.choice([None, "", "x/1", *[valid_id] * 9]),
                arrived_at=event_time
                + timedelta(hours=rng.choice([-1, 0, 1, 54, 60, 72, 700])),
                source_common_name=rng.choice(OUTLETS),
                document_identifier=rng.choice(
                    [None, "", *(f"page-{n}" for n in range(30))]
                ),
                locations=rng.choice(LOCATIONS),
                v2_tone=rng.choice(TONES),
                v2_persons=_make_name_list(rng),
                v2_organizations=_make_name_list(rng),
                v2_themes=rng.choice([None, "THEME,1;THEME,2;OTHER,3;"]),
            )
        )
    long_name_list = names(*(f"Long {i}" for i in range(150)))
    return [
        *rows,
        *rng.sample(rows, size // 10),
        *[record("20200125000000", long_name_list)] * 3,
        *[
            record(
                "20200123060000", names("Hot", "Topic A", "Topic B"), record_id="same"
            )
        ]
        * 200,
        record("20200229235959", names("Alone")),
        record("20191225000000", None),
    ]


def _make_record_lines() -> list[tuple]:
    rng = random.Random(2)
    lines = ["", "", "\t", "# no tabs"]
    for row in make_edge_case_records(250, seed=3):
        lines.append(
            line(
                row["date_text"],
                row["all_names"],
                width=rng.choice([20, 23, 24, 26, 28, *[27] * 12]),
                record_id=row.get("record_id"),
                source_collection=rng.choice(
                    ["", "+7", " 1", "1.0", "2147483648", *["1"] * 9]
                ),
                quotations=rng.choice(["", '"never closed', 'a "quote"', " NULL "]),
            )
        )
    return [(i, rng.choice(FILE_NAMES), text) for i, text in enumerate(lines)]


def _make_entries(*counts: int) -> list[dict]:
    return [{"topic": f'Té "{i}"', "count": count} for i, count in enumerate(counts)]


def _make_archive_feeds() -> list[tuple]:
    first_item = {"date": "2018-12-30", "result": _make_entries(*range(12, 0, -1))}
    mixed_feed = [
        {"date": "2019-01-03", "result": _make_entries(5)},
        {"data": "2019-01-01", "result": _make_entries(1, 2)},
        {
            "date": None,
            "data": "2019-01-07",
            "result": [{"topic": ""}, {"count": 3}, None, 4],
        },
        {"date": "2019-02-29", "data": "2019-01-09", "result": []},
        {"date": "2019-1-4", "result": _make_entries(1)},
        {"date": 20190105, "result": "none"},
        {"result": [{"count": 1}, {}, {"count": 2}]},
        {"date": "2019-01-03", "results": _make_entries(9)},
        {
            "result": [{"count": 2**40, "topic": "Big"}, {"count": 1.5}],
            "date": "2019-01-08",
        },
        {},
    ]
    date_range_feeds = [
        [
            first_item,
            {
                "date": f"{utc('2018-12-30') + timedelta(days):%Y-%m-%d}",
                "result": _make_entries(1),
            },
        ]
        for days in (0, 14, 15, 37, 38, 144, 145, 519, 520, 1812, 1813)
    ]
    valid_json = json.dumps([first_item])
    bodies = [
        json.dumps(feed, indent=1)
        for feed in (
            mixed_feed,
            *date_range_feeds,
            [],
            [{}],
            first_item,
            [first_item, 1],
        )
    ]
    bodies += [
        "",
        "null",
        "[null]",
        valid_json[:-9],
        valid_json + " x",
        valid_json * 2,
        valid_json.replace('"', "'"),
    ]
    return [(feed_id, utc("2020-01-01"), body) for feed_id, body in enumerate(bodies)]


def _make_archive_lines() -> list[tuple]:
    encoded_entries = [json.dumps(entry) for entry in _make_entries(4, 3)]
    runs = [
        (9, "2019-01-01", {"date": "2018-05-01", "result": _make_entries(8, 7, 6)}),
        (
            1,
            "2019-01-02",
            {
                "date": "2018-05-01",
                "result": [*encoded_entries, "{broken", {"topic": ""}],
            },
        ),
        (1, "2019-01-02", {"date": "2018-05-02", "results": _make_entries(2)}),
        (
            2,
            "2019-01-02",
            {"date": "2018-05-02", "result": "none", "results": _make_entries(3)},
        ),
        (2, "2019-01-02", {"date": "2018-05-03", "result": _make_entries(1)}),
        (
            2,
            "2019-01-02",
            {"date": "2018-05-03", "result": [None, {"topic": "X", "count": "?"}]},
        ),
        (2, "2019-01-02", {"date": "2018-05-04", "result": _make_entries(1)}),
        (
            3,
            "2019-01-03",
            {"date": "2018-05-04", "result": [], "results": _make_entries(1)},
        ),
        (4, "2019-01-04", {"date": "2018-05-01"}),
        (4, "2019-01-04", {"date": "2018-02-30", "result": _make_entries(1)}),
        (4, "2019-01-04", [{"date": "2018-05-01", "result": _make_entries(1)}]),
    ]
    rows = [
        (run_id, utc(written_at), json.dumps(payload))
        for run_id, written_at, payload in runs
    ]
    malformed_lines = ["", rows[0][2][:-3], rows[0][2] + "}"]
    return rows + rows[:3] + [(5, utc("2019-01-05"), text) for text in malformed_lines]


def write_edge_case_archive(table_dir: Path) -> str:
    alias_chain = ["Topic C", *(f"Link {i}" for i in range(14)), "Topic D", "Zz", "Yy"]
    return write_archive(
        table_dir,
        news_records=make_edge_case_records(),
        record_lines=_make_record_lines(),
        archive_feeds=_make_archive_feeds(),
        archive_lines=_make_archive_lines(),
        topic_aliases=[
            *zip(alias_chain, alias_chain[1:], strict=False),
            *[("Topic A", "topic a"), ("topic a", "Topic A")] * 2,
            ("Topic E", "Furniture"),
            ("Topic F", "Topic F"),
            ("Topic G", ""),
            ("", "Topic H"),
            ("Topic B", None),
        ],
        stop_topics=[
            ("Furniture", None),
            ("NULL", "a"),
            ("NULL", "b"),
            (None, "c"),
            ("Hot ", "d"),
        ],
    )


def write_tied_archive(table_dir: Path) -> str:
    """Write an archive with near-uniform topic counts, so tie-breaking decides ranks and little can be pruned."""
    rng, rows = random.Random(4), []
    topics = [f"{rng.choice('aBé ～')}{i}" for i in range(150)]
    for _ in range(500):
        num_topics = rng.choices([0, 2, 5, 9, 100], [10, 30, 30, 30, 1])[0]
        row = record(
            f"2020010{rng.choice([1, 2, 9])}000000",
            names(*rng.sample(topics, num_topics)),
            source_common_name=f"{rng.randrange(60)}.example",
        )
        rows += [row] * (1 if num_topics > 9 else rng.choice([1, 1, 1, 3]))
    aliases = [tuple(rng.sample(topics, 2)) for _ in range(70)]
    return write_archive(table_dir, news_records=rows, topic_aliases=aliases)
