"""Generate small, seeded edge-case datasets for all input tables.

All data is synthetic, including the corrupted messages, files and archives.
"""

from __future__ import annotations

from codecs import BOM_UTF8
from datetime import UTC, date, datetime, timedelta
from math import inf, nan
from random import Random

from tallyflow.schemas import CRICKET_DELIVERIES, CRICKET_MATCHES
from tests.builders import timestamp_at, make_csv_bytes, make_payload, make_zip_bytes

NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"
TEAMS = [
    "Pakistan",
    "India",
    "India",
    "Pakistan",
    "india",
    "India ",
    "Zèd XI",
    "",
    None,
]

MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "{}",
    "[17, 4]",
    "link reset",
    make_payload()[:-1],
    make_payload() + " and more",
    f"[{make_payload()}]",
    make_payload().replace('"', "'"),
    make_payload().replace("sensor_id", "Sensor_Id"),
    make_payload(sensor=None),
    make_payload(timestamp=None),
    *[
        make_payload(count=count)
        for count in (-1, 1.0, 2.5, "3", 2**31, None, True, [1])
    ],
    *[
        make_payload(speed=speed)
        for speed in (0, -4, "50", "NaN", 1e39, 1e-60, None, {"a": 1})
    ],
    *[
        make_payload(timestamp=text)
        for text in (
            "",
            "2024-02-30T10:00:00",
            "2024-03-09T24:00:00",
            "2024-03-09T23:59:60",
            "2024-03-09 23:00:00",
            "2024-3-9T23:00:00",
            "2024-03-09T23:00:00Z",
            "2024-03-09T23:00:00\n",
            20240309,
        )
    ],
]


def _generate_messages(rng: Random) -> list[tuple]:
    messages = [(rng.uniform(0, 9000), payload) for payload in MALFORMED_PAYLOADS]
    for sensor in ["A", "a", "A ", "", 'q"\\ü\n', 7]:
        second = rng.randrange(0, 3600, 60)
        for _ in range(120):
            second += rng.choice([0, 1, 15, 30, 60, 60, 119, 120, 300, 600, 601, 1800])
            second += rng.choices([0, 40_000], [60, 1])[0]
            values = (
                rng.choice([0, 0, 3, 20, 2**31 - 1]),
                rng.choice([20, 40, 40.01, 79.99, 80, 0.125, 0.001]),
                rng.choice(["HIGH", "HIGH", "HIGH", "LOW", "MEDIUM", "high", "", None]),
            )
            for _ in range(rng.choice([1, 1, 1, 2])):
                delay = rng.choice([0, 0, 0, 0.25, 14, -90, 600, 601, 5000])
                messages.append((second + delay, make_payload(sensor, second, *values)))
    messages += [
        (5, make_payload("reset", timestamp="1970-01-01T00:00:00")),
        (7, make_payload("idle", count=0)),
    ]
    messages += [
        (6, make_payload("reset", timestamp="1969-12-31T23:59:59", level="HIGH"))
    ]

    rows, offsets = [], [65_400, 0, 10**12]
    for message_id, (second, payload) in enumerate(
        sorted(messages, key=lambda message: message[0])
    ):
        partition = rng.randrange(3)
        offsets[partition] += rng.choices([1, 2, 70_000], [30, 2, 1])[0]
        key = rng.choice(["A", "a", None])
        rows.append(
            (
                message_id,
                partition,
                offsets[partition],
                timestamp_at(second),
                key,
                payload,
            )
        )
    rng.shuffle(rows)
    return rows


def _generate_samples(rng: Random) -> list[tuple]:
    gauges = [
        "total_vehicle_count",
        "avg_speed",
        "congestion_hotspot",
        "busiest_sensor",
    ]
    series = [
        ("streamer", target, metric, sensor)
        for metric in [*gauges, "sudden_speed_drop", "AVG_SPEED", "up"]
        for target, sensor in ["1A", "2A", "1B", "1b", "2é", ("1", None)]
    ]
    series += [
        ("broker", "3", metric, None)
        for metric in (
            "up",
            "kafka.server<type=Ab, name=C, name=Dé><>Value",
            "kafka.server<type=, name=N><>Value",
            "kafkaXserver<type=T, name=N><>Value",
            "kafka.server<type=T$1, name=N><>Value\n",
            "kafka.server<type=T$1, name=N><>Value",
        )
    ]
    rows = []
    for job, target, metric, sensor in series:
        values = (
            [1, 1, 0, 0, 2, nan, None]
            if metric == "up"
            else [0, 0, 40, 80, 80, -8, nan, inf]
        )
        seconds = {base + rng.randrange(-60, 40) * 7.5 for base in (3600, 90_000) * 25}
        for second in sorted(seconds):
            row = (
                timestamp_at(second),
                job,
                target,
                metric,
                sensor,
                rng.choice(values),
            )
            rows += [row] * rng.choice([1, 1, 2])
    near_zero_sample = ("streamer", "1", "congestion_hotspot", "dust", 1e-9)
    rows += [(timestamp_at(second), *near_zero_sample) for second in (0, 60)]
    rng.shuffle(rows)
    return rows


def _generate_logs(rng: Random) -> list[tuple]:
    timestamps = [
        str(timestamp_at(rng.randrange(0, 12 * 86_400, 1800))) for _ in range(60)
    ]
    timestamps += [
        None,
        "",
        "0000-00-00 00:00:00",
        "2024-02-30 10:00:00",
        "2024-03-10 02:30:00",
    ]
    rows = []
    for _ in range(400):
        event = (
            rng.choice([*range(-3, 60), None]),
            rng.choice([1, 1, 1, 1, *range(14), None]),
            rng.choice(["play", "play", "play", "skip", "Play", None]),
            rng.choice(timestamps),
            rng.choice(["mobile", "N/A", None]),
            rng.choice(["EU", "eu", "N/A", None]),
            rng.choice([f"s{rng.randrange(300)}", "", None]),
        )
        for _ in range(rng.choice([1, 1, 2, 3])):
            rows.append((*event, date(2024, 3, rng.randrange(10, 18))))
    return rows


def _generate_snapshots(rng: Random) -> list[tuple]:
    return [
        (
            row_id,
            rng.choice([*range(10), None]),
            *rng.choice([("T", "Folk"), ("T", "Folk"), ("t", "N/A"), (None, None)]),
            *rng.choice([(10, "X"), (None, None), (None, None)]),
            date(2024, 3, rng.choice([11, 12, 14, 16, 20])),
        )
        for row_id in rng.sample(range(1000), 60)
    ]


def _generate_matches(rng: Random) -> list[tuple]:
    days = [f"2024/03/{day:02}" for day in (1, 2, 3, 10, 11, 25)]
    string_values = ["NA", "", "x", "X", 'a "b", c', None]
    rows = []
    for _ in range(120):
        row = {
            name: rng.choice(string_values if dtype == "string" else [0, 7])
            for name, dtype in CRICKET_MATCHES.items()
        }
        row |= {name: rng.choice(TEAMS) for name in ("team1", "team2")}
        row["winner"] = rng.choice(
            [row["team1"], row["team1"], row["team2"], "NA", None]
        )
        row["match_id"] = rng.choice([*range(1_000_000, 1_000_090), None, None])
        row["match_date"] = rng.choice(
            [*days, "2024/02/30", "2024-03-05", "2024/3/6", None]
        )
        row |= {"umpire3": None, "win_by_wickets": None, "dl_applied": 1}
        rows += [tuple(row.values())] * rng.choice([1, 1, 2])
    return rows


def _generate_deliveries(rng: Random) -> list[tuple]:
    rows = [
        (
            rng.choice([*range(1_000_000, 1_000_100), None]),
            rng.choice([1, 2, None]),
            rng.choice([0.1, 0.2, 49.6, nan, -inf, None]),
            *[rng.choice(TEAMS) for _ in range(4)],
            rng.choice([0, 4, 2**31 - 1, None]),
            rng.choice([0, 1, None]),
            rng.choice(["NA", "caught", None]),
            "",
            None,
        )
        for _ in range(300)
    ]
    return [*rows, *rows[:20], (1, 1, nan, "Lone XI", *[None] * 8)]


def _generate_prices(rng: Random) -> list[tuple]:
    days = [date(2024, 2, 20) + timedelta(offset) for offset in range(28)]
    days += [date(2022, 3, 17), date(2022, 3, 18), date(2022, 3, 19)]
    rows = [("OLD", date(2020, 1, 2), 1, 1, 1, 1, 1, 0, 0, None, timestamp_at(0))]
    rows += [("ONE", days[27], 1, 1, 1, 1, 1, 0, 0, None, timestamp_at(0))]
    for ticker in ["AAA", "aaa", "ERR", "FUND", "", 'Q",\n', "NONE"]:
        for day in rng.sample(days, 22):
            for fetch_second in rng.sample(range(5), rng.choice([1, 1, 2])):
                prices = [
                    rng.choice([0.1, 0.1, 7.3, 1e-7, 0, nan, inf, None])
                    for _ in range(4)
                ]
                row = (
                    ticker,
                    day,
                    *prices,
                    rng.choice([10**12, 5, None]),
                    0.1,
                    0,
                    None,
                )
                rows += [(*row, timestamp_at(fetch_second))] * rng.choice([1, 1, 2])
    return rows


def _generate_ticker_lists(rng: Random) -> list[tuple]:
    return [
        (
            entry_id,
            rng.choice(
                ["sponsors", "sponsors", "consumer-cyclical", "energy", "Sponsors"]
            ),
            rng.choice(
                ["AAA", "aaa", "ERR", "FUND", "", 'Q",\n', "OLD", "ONE", "GONE"]
            ),
            rng.choice([None, "", " padded ", 'a "b",\r\nc\\']),
        )
        for entry_id in rng.sample(range(100), 30)
    ]


def _generate_posts(rng: Random) -> list[tuple]:
    tokens = [
        "Cricket",
        "world cup",
        "WORLD  CUP",
        "the",
        "bat",
        "bats",
        "Bat's",
        "'bat'",
        "boss",
    ]
    tokens += [
        "bos",
        "s",
        "'s",
        "x's's",
        "42",
        "42's",
        "٤٢",
        "4_2",
        "²",
        "ÉTÉ",
        "雲球",
        "🏏",
        "'",
    ]
    tokens += [
        "http",
        "seehttps://a.example/x",
        "www.b",
        "WWW.c",
        '"q"',
        "\\",
        "fast bowler",
    ] * 2
    separators = [
        " ",
        " ",
        ", ",
        "\n",
        "\r\n",
        "\r",
        "\t",
        NO_BREAK_SPACE,
        EM_SPACE,
        "—",
    ]

    def generate_text(num_tokens: int) -> str:
        words = [rng.choice(separators) + rng.choice(tokens) for _ in range(num_tokens)]
        return "".join(words) + rng.choice(separators)

    start_epoch = int(datetime(2024, 2, 26, tzinfo=UTC).timestamp())
    return [
        (
            post_id,
            rng.choice([generate_text(2), "NA", ""]),
            rng.choice(
                [
                    generate_text(30),
                    generate_text(30),
                    generate_text(200),
                    None,
                    "",
                    " \n",
                    "N/A",
                    " N/A ",
                ]
            ),
            f"https://forum.example/{post_id % 50}",
            rng.choice(["ann", "Ann", "None", None]),
            start_epoch + rng.randrange(80) * 21_600 + rng.choice([0, -1, 700]),
            rng.choice([-5, 1, 1, 2**31 - 1]),
            rng.choice(["big", "big", "big", "Big", ""]),
        )
        for post_id in rng.sample(range(10_000), 400)
    ]


def _generate_landing_files() -> list[tuple]:
    header = b"user_id,content_id,action,timestamp,device,region,session_id"
    valid_line = b"1,2,play,2024-03-10 02:30:00,mobile,EU,s1"
    log_lines = [
        BOM_UTF8 + header,
        valid_line,
        valid_line,
        b"",
        header,
        b",,,,,,",
        b'"+7","-0","a ""b"", c","", N/A ,x"y,\\',
        b"1,2,play",
        valid_line + b",surplus",
        b'1,2,"open quote,2024-03-10 02:30:00,mobile,EU,s1',
        b" 1,2,play,,,,",
        b"1.0,2,play,bad,,,",
        b"9223372036854775808,2,play,,,,",
        b"9223372036854775807,3,pl\xff\xfeay,,,,",
        b"1,2,play,2024-02-30 10:00:00,,,",
        b" ",
    ]
    metadata_csv = b"content_id,title,category,length,artist\n1,T,Folk,2147483648,X\n2,T,,-1,\n,,,,\n"
    return [
        ("logs", "2024-03-01", 1, b"\r\n".join(log_lines)),
        ("logs", "2024-03-01", 1, b""),
        ("logs", "2024-03-02", 1, b"\n".join(log_lines)),
        ("logs", "2024-03-02", 2, header + b"\n" + valid_line + b"\n"),
        ("logs", "2024-03-03", 1, b"\n" + valid_line),
        ("logs", "2024-03-04", 3, header),
        ("logs", "2024-03-04", 2, header + b"\n" + valid_line),
        ("metadata", "2024-03-02", 1, metadata_csv),
        *[
            ("metadata", day, 1, metadata_csv)
            for day in ("2024-02-30", "2024-3-2", "", "2024-03-02 ")
        ],
    ]


def _generate_other_files(rng: Random) -> list[tuple]:
    post = ["t", 'a "b",\r\n\nc\\', "u", "NA", "2024-03-10 02:30:00", "+5", " c "]
    posts = [
        [
            "Title",
            "Post Text",
            "Submission URL",
            "Author",
            "Date Posted",
            "Upvotes",
            "Name",
        ]
    ]
    posts += [
        post,
        [],
        post[:3],
        post,
        [*post, "x"],
        ["", "x" * 50_000 + '"' * 9_000, *post[2:]],
    ]
    posts += [[*post[:4], "2024-03-10T02:30:00", "2147483648", "\r"]]
    prices_csv = (
        b"Volume,Ticker,Date,Close,open,Currency\r\n10,A,2024-02-29,1e3,1,Z\r\n\r\n1,2\r\n"
        b'1.0,"B,b",2023-02-29,NaN,.5,\r\n99999999999999999999,,2024-1-1,1e999,5.,N/A\r\n'
        b"-3,C,,12d,-1,Z"
    )
    match_header = [name.removeprefix("match_") for name in CRICKET_MATCHES]
    matches = [
        match_header,
        *_generate_matches(rng)[:60],
        ["short"],
        ["1.5", *["India", "Pakistan"] * 8, ""],
    ]
    deliveries = [
        [*row[::-1], "extra"]
        for row in [list(CRICKET_DELIVERIES), *_generate_deliveries(rng)]
    ]
    match_member = ("ODI_Match_info.csv", BOM_UTF8 + make_csv_bytes(matches))
    delivery_member = (
        "ODI_Match_Data.csv",
        make_csv_bytes([*deliveries, [1_000_001]], "\n"),
    )
    valid_zip = make_zip_bytes(
        match_member, ("notes/", b""), ("notes/résumé.txt", b"fine print")
    )
    files = [
        ("posts", BOM_UTF8 + make_csv_bytes(posts)),
        ("posts", b"\n\n" + make_csv_bytes(posts[:2], "\n") + b't,"cut off\nhere'),
        ("posts", BOM_UTF8),
        ("prices", BOM_UTF8 + prices_csv),
        ("prices", b"Ticker,Date\n"),
        ("prices", b""),
        ("cricket", valid_zip),
        ("cricket", valid_zip[:-30]),
        ("cricket", valid_zip.replace(b"fine print", b"fine pr1nt")),
        (
            "cricket",
            make_zip_bytes(
                delivery_member, delivery_member, ("ODI_Match_info.csv", b"")
            ),
        ),
        ("cricket", make_zip_bytes(("old/ODI_Match_info.csv", match_member[1]))),
        ("cricket", make_zip_bytes()),
        ("cricket", b""),
    ]
    return [(dataset, "2024-03-01", 1, content) for dataset, content in files]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Return the edge-case rows for every table, keyed by table name."""
    rng = Random(11)
    files = [*_generate_landing_files(), *_generate_other_files(rng)]
    word_lists = {
        "keyword": ["cricket", "World Cup", "été", "absent"],
        "stop": ["the", "4_2"],
        "missing": ["", "NA", "N/A", "7"],
    }
    return {
        "traffic_messages": _generate_messages(rng),
        "metric_samples": _generate_samples(rng),
        "source_files": [
            (n, *run_info, f"file-{n}", content)
            for n, (*run_info, content) in enumerate(files)
        ],
        "activity_logs": _generate_logs(rng),
        "content_metadata": _generate_snapshots(rng),
        "cricket_matches": _generate_matches(rng),
        "cricket_deliveries": _generate_deliveries(rng),
        "price_history": _generate_prices(rng),
        "ticker_lists": _generate_ticker_lists(rng),
        "ticker_info": [
            ("AAA", "EQUITY", "Tech", None),
            ("ERR", "EQUITY", None, "timeout"),
            ("GONE", None, None, "unknown ticker"),
            ("FUND", "ETF", None, None),
        ],
        "forum_posts": _generate_posts(rng),
        "word_lists": [
            (term, name) for name, terms in word_lists.items() for term in terms
        ],
    }
