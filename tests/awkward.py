"""A small edge-case dataset. All data, including the malformed JSON, is synthetic.

Values are sampled from short lists so that ties, duplicates and shared keys are common. The data
is skewed: one account, one session and one track each appear in about a third of the events.
"""

import json
import random
from datetime import datetime, timedelta

from playmart.functions.clock import DAY_MS, FIRST_MS, HOUR_MS, LAST_MS, MINUTE_MS
from tests.support import (
    MONDAY_MS,
    DEFAULT_MAPPING,
    log_line,
    make_play,
    song,
    write_dataset,
)

NAN, INF = float("nan"), float("inf")
OVERSIZED_TEXT = "é" * 129
ARTISTS = ["Alder", "Alder ", " Alder", "alder", "Bjørn", "BJØRN", "Ce  dar", "Ce dar"]
ARTISTS += ["樫", "😀", ""]
TITLES = [
    "Rain",
    "Rain  ",
    "Rain\t",
    "rain",
    "Rian",
    "Rainy",
    "Echo",
    "Ëcho",
    "😀",
    "ｚ",
    "7",
    "",
]
PAGES = ["NextSong"] * 12 + [
    "nextsong",
    "Home",
    "Advert",
    "Advert",
    "Upgrade",
    "Submit Upgrade",
]
USER_AGENTS = [
    '"App/1 (Sys; 2)"',
    "App/2 ( Sys )",
    "Solo",
    "/x (",
    "a b(;)",
    "x)(open",
    "",
    OVERSIZED_TEXT,
]
EDGE_CASE_TIMESTAMPS = [
    0,
    -1,
    -1500,
    1_541_376_000,
    FIRST_MS,
    FIRST_MS - 1,
    LAST_MS,
    LAST_MS + 1,
]
EXTREME_TIMESTAMPS = [2**63 - 1, -(2**63)]
BROKEN_JSON = [
    "",
    " \t",
    "null",
    "7",
    "[{}]",
    "{}{}",
    '{"artist": "cut',
    "plain text",
    "{}",
]


def write_edge_case_dataset(output_dir, seed=7):
    rng = random.Random(seed)
    events = make_edge_case_events(rng, 1500)
    incoming_events = [_random_event(rng, finite=True) for _ in range(300)]
    incoming_events += [
        e for e in events[:60] if "NaN" not in log_line(e) and "Inf" not in log_line(e)
    ]
    incoming_events += incoming_events[:20] + [
        make_play(userid=99, ts=MONDAY_MS + 400 * DAY_MS)
    ]
    lines = [log_line(event) for event in incoming_events]
    lines += [
        log_line(make_play(userid=value))
        for value in ("", " 12 ", "x", "1.0", 2**63, [1], True)
    ]
    lines += BROKEN_JSON + ['{"userid": 5, "client": {"userId": 6}, "tags": []}']
    song_payloads = [json.dumps(_random_song(rng, finite=True)) for _ in range(80)]
    song_payloads += [
        json.dumps(song(year=value)) for value in ("", "1999", "soon", 2**31, {})
    ]
    path_prefixes = [
        "log-data/2018/11/",
        "log-data/20189/",
        "log-data/2019/01/",
        "_odd dir/%2F+",
        "",
    ]
    return write_dataset(
        output_dir,
        staged_events=events,
        staged_songs=make_edge_case_songs(rng, 70),
        log_lines=[
            (
                f"{path_prefixes[i % 5]}{i % 2}.json",
                i + 1,
                _random_delivery_time(rng),
                line,
            )
            for i, line in enumerate(lines)
        ]
        + [("clean/a.json", 1, _random_delivery_time(rng), log_line(make_play()))],
        song_files=[
            (f"song_data/A/A/{'AB'[i % 2]}/{i}.json", _random_delivery_time(rng), text)
            for i, text in enumerate(song_payloads + BROKEN_JSON)
        ],
        log_jsonpaths=[
            ("mappings/current.json", DEFAULT_MAPPING),
            (
                "mappings/nested.json",
                _mapping_json(["$.client['userId']", "$.artist.name"] * 9),
            ),
            ("mappings/short.json", _mapping_json(["$.artist"] * 17)),
            ("mappings/indexed.json", _mapping_json(["$.tags[0]"] * 18)),
            ("mappings/text.json", "jsonpaths"),
        ],
    )


def make_edge_case_events(rng, count):
    events = [_random_event(rng) for _ in range(count)]
    events += [
        make_play(userid=3, page="Close Account"),
        make_play(userid=None, page="Close Account"),
    ]
    events += [
        make_play(userid=50, page="Home"),
        make_play(iteminsession=2**31 - 1),
        {},
    ]
    events += [
        make_play(userid=60 + i, ts=ts) for i, ts in enumerate(EDGE_CASE_TIMESTAMPS)
    ]
    events += [
        make_play(userid=70, ts=ts, page=page)
        for ts in EXTREME_TIMESTAMPS
        for page in PAGES[11:]
    ]
    return events + rng.choices(events, k=count // 10)


def make_edge_case_songs(rng, count):
    songs = [
        song(),
        song(song_id="SO2", duration=100.0),
        song(song_id="SO0", duration=300.0),
        {},
    ]
    songs += [_random_song(rng) for _ in range(count)]
    return songs + rng.choices(songs, k=count // 10)


def _random_event(rng, finite=False):
    choice = rng.choice
    is_hot_session = rng.random() < 1 / 3
    is_hot_track = rng.random() < 1 / 3
    day_offset = choice([-40, -7, -1, 0, 0, 1, 2, 3, 7, 25, 26, 56])
    time_of_day_ms = (
        choice([0, 1, 23]) * HOUR_MS + choice([0, 1, 2, 30, 31, 59]) * MINUTE_MS
    )
    event = dict(
        artist="Alder" if is_hot_track else choice(ARTISTS),
        auth=choice(["Logged In", " ", ""]),
        firstname=choice(["Ada"] * 9 + ["ada", OVERSIZED_TEXT]),
        gender=choice(["F"] * 9 + ["M", "é"]),
        iteminsession=choice([-1, 5000, *range(12)]),
        lastname=choice(["Vale", "Vale", ""]),
        length=choice(
            [100.0, 150.0, 199.5, 7200.9, 0.0, -5.0, 86400.0]
            + [NAN, INF] * (not finite)
        ),
        level=choice(["free", "free", "paid", "paid", "Paid", ""]),
        location=choice(["Easton", "Weston", ""]),
        method="PUT",
        page=choice(PAGES),
        registration=choice([MONDAY_MS - 90.5 * DAY_MS, MONDAY_MS * 1.0, -1.0, 1e300]),
        sessionid=1 if is_hot_session else rng.randrange(12),
        song="Rain" if is_hot_track else choice(TITLES),
        status=choice([200] * 8 + [399, 400] + [500] * 30 * (day_offset == 3)),
        ts=MONDAY_MS + day_offset * DAY_MS + time_of_day_ms + choice([0, 0, 1, 999]),
        useragent=choice(USER_AGENTS),
        userid=1 if is_hot_session else choice([-4, 2, 3, 9, 10, 11, 12, 2**40]),
    )
    if event["length"] in (NAN, INF) and event["userid"] != 12:
        event["length"] = 200.0
    return _with_nulls(rng, event)


def _random_song(rng, finite=False):
    choice = rng.choice
    extreme_values = [1e19] + [NAN, INF] * (not finite)
    record = dict(
        num_songs=1,
        artist_id=choice([f"AR{n}" for n in range(25)] + [OVERSIZED_TEXT]),
        artist_latitude=choice([-2.5, 2.5, 2.4, 0.0] * 3 + extreme_values),
        artist_longitude=choice([-90.049, 10.5]),
        artist_location=choice(
            ["Easton", "Easton ", "", " ", "Weston", OVERSIZED_TEXT]
        ),
        artist_name=choice(ARTISTS),
        song_id=choice([f"SO{n}" for n in range(30)] + [OVERSIZED_TEXT]),
        title=choice(TITLES),
        duration=choice([100.0, 100.5, 90.1, 90.2, 200.0] * 2 + extreme_values),
        year=choice([0, -5, 1999, 2000, 2004]),
    )
    return _with_nulls(rng, record)


def _with_nulls(rng, row):
    return {name: None if rng.random() < 0.04 else value for name, value in row.items()}


def _random_delivery_time(rng):
    return datetime(2018, 11, 7) + timedelta(days=rng.choice([0, 1, 30]))


def _mapping_json(paths):
    return json.dumps({"jsonpaths": list(paths)})
