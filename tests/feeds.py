"""Small test feeds covering edge cases: ties, exact timeout boundaries, nulls and a hot key.

All users, addresses and lines are synthetic. Malformed records are intentional.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone
from itertools import accumulate
from random import Random

# Upper bound on how far a row lags behind the maximum event time seen so far.
MAX_LATENESS_S = 130

_ADDRESSES = ["192.0.2.1", "192.0.2.1", "192.0.2.1", "192.0.2.2", "2001:db8::1", ""]
_URLS = [
    "/",
    "/",
    "/a",
    "/A",
    "/a?x=1",
    "/static/a.css",
    "/é",
    "/～",
    "/😀",
    "/100%d",
    "",
]
_WORDS = ["a", "a", "a", "A", "a,", "", "", "é", "é", "～", "😀", "x\ty", " ", "z\n"]
_KEYS = [b"a", b"a", None, b"", b"a", b"\xff", b"\xfe"]
_INVALID_UTF8 = [
    b"\xff",
    b"\xc3",
    b"\xe2\x82",
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"\xed\xa0\x80",
]


def log_line(epoch_s: int, url: str = "/", ip: str = "192.0.2.1") -> str:
    """Format an access log line."""
    timestamp = datetime.fromtimestamp(epoch_s, timezone.utc)
    return f"{ip} - - {timestamp:%d/%m/%Y:%H:%M:%S} +0800 GET {url}"


def generate_feeds(start_s: int, seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows for each feed in arrival order."""
    gen = _FeedGenerator(Random(seed), start_s)
    shop_events = gen.shop_events()
    return {
        "user_behavior": gen.with_copies(gen.numbered(gen.with_nulls(shop_events))),
        "behavior_lines": gen.lines(
            [" ,\t".join(map(str, row)) for row in gen.shop_events()]
        ),
        "access_log_lines": gen.lines(gen.log_lines()),
        "sensor_lines": gen.sensor_lines(),
        "text_lines": gen.numbered([(gen.text(),) for _ in range(150)]),
        "login_events": gen.numbered(gen.with_nulls(gen.logins())),
        "account_reviews": [
            (user, (True, False, None)[user % 3], user > 6) for user in range(12)
        ],
        "order_events": gen.numbered(gen.orders()),
        "topic_records": gen.with_copies(gen.topic_records()),
        "events": gen.with_copies(gen.events()),
    }


class _FeedGenerator:
    def __init__(self, rng: Random, start_s: int):
        self._random = rng
        self._pick = rng.choice
        self._start_s = start_s

    def shop_events(self) -> list[tuple]:
        pick = self._pick
        behaviors = ["pv"] * 6 + ["cart", "cart", "buy", "buy", "fav", "PV", ""]
        items = [7] * 6 + [-1, 9, 10, 11, 12, 13, 2**40]
        return [
            (
                pick([1, 1, 1, 2, 3]),
                pick(items),
                pick([1, 1, 2]),
                pick(behaviors),
                time_s,
            )
            for time_s in self._times(600, [0] * 16 + [1, 1, 149, 150, 300])
        ]

    def log_lines(self) -> list[str]:
        times = self._times(600, [0] * 60 + [1] * 60 + [5] * 10 + [899, 900])
        return [
            f"{log_line(ts, self._pick(_URLS), self._pick(_ADDRESSES))} 200"
            for ts in times
        ]

    def sensor_lines(self) -> list[tuple]:
        sensors = ["hall"] * 5 + [" hall\t", "HALL", "", "a", "b", "c", " "]
        values = [
            "0",
            "-0.0",
            "10",
            "10.5",
            "20.",
            ".5e1",
            "-3E1",
            "NaN",
            "-Infinity",
            "nan",
            "1d",
        ]
        times = self._times(500, [0] * 20 + [1] * 12 + [14, 15, 59, 60])
        lines = self.lines(
            [f"{self._pick(sensors)}, {ts}, {self._pick(values)}" for ts in times]
        )
        clock_us = (
            1_000_000 * ts + self._pick([0, 999_999]) for ts in accumulate(times, max)
        )
        return [
            (seq, received_us, line)
            for (seq, line), received_us in zip(lines, clock_us)
        ]

    def logins(self) -> list[tuple]:
        event_types = ["fail"] * 12 + ["success"] * 3 + ["FAIL", "logout"]
        users = [1] * 7 + [2, 2, 2, 3, 4, 5, 6, 7, -8]
        return [
            (self._pick(users), self._pick(_ADDRESSES), self._pick(event_types), time_s)
            for time_s in self._times(800, [0] * 14 + [1] * 8 + [2, 3, 57])
        ]

    def orders(self) -> list[tuple]:
        event_types = ["create"] * 4 + ["pay"] * 4 + ["other", "PAY"]
        times = self._times(500, [0] * 6 + [1, 299, 300, 600, 899, 900])
        rows = [
            (self._pick([0, 1 + i // 8, 2 + i // 8]), self._pick(event_types), time_s)
            for i, time_s in enumerate(times)
        ]
        trailing_rows = [(-1, "create", max(times)), (-2, "create", max(times) + 1)]
        return [
            *self.with_nulls(rows),
            *trailing_rows,
            (-3, "create", max(times) + 900),
        ]

    def topic_records(self) -> list[tuple]:
        offsets, rows = {}, []
        for time_s in self._times(300, [0, 0, 1, 60]):
            partition = (
                self._pick(["text_feed"] * 5 + ["Text_feed"]),
                self._pick([0, 0, 0, 1, 2]),
            )
            offsets[partition] = offsets.get(partition, 2**33) + self._pick(
                [1] * 8 + [2, 9]
            )
            text = self.text().encode()
            value = self._pick(
                [text] * 6 + [None, text + self._pick(_INVALID_UTF8) + text]
            )
            time_us = self._or_null(time_s * 10**6)
            key = _KEYS[offsets[partition] % len(_KEYS)]
            rows.append((*partition, offsets[partition], time_us, key, value))
        return rows

    def events(self) -> list[tuple]:
        types = ["view", "click", "purchase"]
        values = [1.5, -2.0, 7.25, float("nan"), float("inf")]
        times = self._times(600, [0] * 6 + [300, 7_200, 7_200])
        rows = [
            (
                time_s * 10**6 - self._pick([0, 0, 1]),
                self._pick([1, 1, 2]),
                self._pick(types),
            )
            for time_s in times
        ]
        rows = self.with_nulls([(*row, self._pick(values)) for row in rows])
        return [(i // 2, *row) for i, row in enumerate(rows)]

    def text(self) -> str:
        return " ".join(self._random.choices(_WORDS, k=self._random.randrange(6)))

    def lines(self, lines: Sequence[str]) -> list[tuple]:
        """Number the lines and truncate a few. The ``~`` suffix invalidates partial timestamps."""
        truncated = (line[: self._random.randrange(len(line))] + "~" for line in lines)
        return self.numbered(
            [(self._pick([line] * 15 + [bad]),) for line, bad in zip(lines, truncated)]
        )

    def numbered(self, rows: Sequence[tuple]) -> list[tuple]:
        increments = (self._pick([1, 1, 1_000]) for _ in rows)
        return [(seq - 2_000, *row) for seq, row in zip(accumulate(increments), rows)]

    def with_nulls(self, rows: Sequence[tuple]) -> list[tuple]:
        return [tuple(map(self._or_null, row)) for row in rows]

    def with_copies(self, rows: Sequence[tuple]) -> list[tuple]:
        return [row for row in rows for _ in range(self._pick([1, 1, 1, 1, 2, 3]))]

    def _or_null(self, value):
        return None if self._random.random() < 0.03 else value

    def _times(self, count: int, increments: Sequence[int]) -> list[int]:
        clock = accumulate(self._random.choices(increments, k=count))
        lags = [0] * 30 + [1, 2, 61, 65, MAX_LATENESS_S - 1]
        return [self._start_s + elapsed_s - self._pick(lags) for elapsed_s in clock]
