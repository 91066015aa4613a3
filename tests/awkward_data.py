"""Generate small input tables that cover many edge cases.

All data is synthetic, including the deliberately corrupted pages and messages.
"""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from tagtide.sources.schemas import INPUT_TABLES
from tests.support import add_file, at, to_epoch_seconds

TRACKED = ["python", "java", "c#", "r", "rust", "perl", "Größe", "never-asked"]
# The last two sort differently by code point and by UTF-16 code unit.
LIBRARIES = [
    "django",
    "spring",
    "nlp",
    "regex",
    "Python",
    " java",
    "python-3.x",
    "ｐｙ",
    "😀",
]
BRACE_TAGS = ["{", "}", "{}", '{python,"c#"}', "{ JAVA ,r|rust}", "{python|java"]
EDGE_CASE_TAGS = [None, "", "|", *BRACE_TAGS, "r|r"]
TITLES = [
    None,
    "",
    "  ",
    "\t",
    'Sort a "list"\n',
    "&quot;Größe&quot; 😀",
    "ｐｙ",
    "\\u0041",
    "NaN, ]",
]
BOUNDARY_TIMESTAMPS = [
    "2007-12-31 23:59:59.999999",
    "2008-01-01",
    "2016-12-31 23:59:59",
    "2017-01-01",
    "2020-01-01",
    "2022-08-31 23:59:59.999999",
    "2022-09-01",
    "2024-03-10 02:30:00",
    "2026-06-16 23:59:59.999999",
    "2026-06-17",
    "2026-06-17 23:59:59.999999",
    "2026-06-18",
    "2026-07-01",
    "1969-12-31 23:59:59.5",
]
ABSENT = object()
EDGE_CASE_INTEGERS = [
    ABSENT,
    "null",
    '"7"',
    "7.0",
    "7e0",
    "true",
    "[7]",
    "9223372036854775808",
]
EDGE_CASE_FIELDS = {
    "question_id": [*EDGE_CASE_INTEGERS, "9223372036854775807", "-1"],
    "creation_date": [
        *EDGE_CASE_INTEGERS,
        "1781654400000",
        "253402300799",
        "253402300800",
        "-62135596801",
        "-1",
        "1664085391",
        "1664085392",
        "1781686510",
        "1781686511",
        "1710037800",
    ],
    "title": [ABSENT, "null", "7", '["a"]', '{"a":1}'],
    "tags": [
        ABSENT,
        "null",
        "[]",
        '"python"',
        '["python",null]',
        '["java",1]',
        '[""]',
        '["r|c#"]',
    ],
    "score": [*EDGE_CASE_INTEGERS, "2147483648", "-2147483648"],
    "answer_count": [*EDGE_CASE_INTEGERS, "2147483647"],
}
NON_OBJECT_JSON = ["null", "[]", "7", '"text"', '"{\\"question_id\\":1}"', "1.50"]
MALFORMED_JSON = ['{"items":[', "{} x", "{}{}", "{},1", "{'a':1}", '{"a":NaN}']
UNPARSEABLE_PAYLOADS = ["", " \t\r\n", "\f", "ping", *MALFORMED_JSON]


class EdgeCaseGenerator:
    """Generates reproducible test rows from a fixed seed."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def sometimes(self, probability: float) -> bool:
        return self.random.random() < probability

    def moment(self, start: str, days: int) -> datetime:
        """Return a random timestamp in 30-minute steps, so ties and boundary values are common."""
        return at(start) + timedelta(minutes=30 * self.random.randrange(days * 48))

    def tag_list(self) -> list[str]:
        return self.random.choices(
            TRACKED[:-1] + LIBRARIES, k=self.pick([1, 2, 2, 3, 9])
        )

    def question(self, question_id: int, start_dates: list[str]) -> dict:
        created_at = self.moment(self.pick(start_dates), 2)
        return {
            "id": question_id,
            "title": self.pick(TITLES),
            "creation_date": (
                at(self.pick(BOUNDARY_TIMESTAMPS))
                if self.sometimes(0.2)
                else created_at
            ),
            "tags": (
                self.pick(EDGE_CASE_TAGS)
                if self.sometimes(0.25)
                else "|".join(self.tag_list())
            ),
            "score": self.pick([None, 0, 0, 1, -(2**31), 2**31 - 1]),
            "answer_count": self.pick([None, 0, 1, -1]),
        }

    def item(self) -> str:
        if self.sometimes(0.05):
            return self.pick(NON_OBJECT_JSON)
        ascii_only = self.sometimes(0.5)
        fields = {
            "question_id": str(self.pick([500, self.random.randrange(330, 420)])),
            "creation_date": str(to_epoch_seconds(str(self.moment("2026-06-15", 5)))),
            "title": json.dumps(self.pick(TITLES), ensure_ascii=ascii_only),
            "tags": json.dumps(self.tag_list(), ensure_ascii=ascii_only),
            "score": str(self.random.randrange(-2, 50)),
            "answer_count": "0",
            "owner": '{"user_id": null, "score": "x"}',
        }
        for name in self.random.sample(
            list(EDGE_CASE_FIELDS), self.pick([0, 0, 1, 1, 2])
        ):
            fields[name] = self.pick(EDGE_CASE_FIELDS[name])
        serialized = [
            f'"{name}": {text}' for name, text in fields.items() if text is not ABSENT
        ]
        self.random.shuffle(serialized)
        return "{" + ", ".join(serialized) + "}"

    def page(self, page_id: int) -> dict:
        items = ", ".join(self.item() for _ in range(self.pick([0, 3, 8, 12])))
        has_more_field = self.pick(
            [', "has_more": true'] * 5 + [', "has_more": "true"', ""]
        )
        quota = self.pick(["9", "10", '"1"', "1.0", "null"])
        body = f' {{"items": [{items}]{has_more_field}, "quota_remaining": {quota}}}\n'
        invalid_bodies = [
            None,
            "{}",
            '{"items":null}',
            '{"items":{}}',
            '{"items":"[1]"}',
            body + "]",
        ]
        fetched_at = self.moment("2026-06-16", 4)
        return {
            "page_id": page_id,
            "run_id": page_id % 4,
            "run_at": fetched_at - timedelta(microseconds=self.pick([0, 1])),
            "langage": self.pick([*TRACKED[:-1], "Python"]),
            "page_no": 1,
            "fetched_at": fetched_at,
            "http_status": self.pick([200] * 7 + [500]),
            "body": (
                self.pick(invalid_bodies + UNPARSEABLE_PAYLOADS + NON_OBJECT_JSON)
                if self.sometimes(0.3)
                else body
            ),
        }

    def with_repeats(self, rows: list) -> list:
        return rows + self.random.choices(rows, k=len(rows) // 5)

    def public_questions(self) -> list[dict]:
        start_dates = [
            f"{year}-{month}-28" for year in range(2008, 2025) for month in ("02", "12")
        ]
        rows = [
            self.question(question_id, start_dates[:8] + start_dates[10:])
            for question_id in range(320)
        ]
        for row in rows:
            lifetime = timedelta(milliseconds=self.pick([-1, 0, 999, 1500, 10**10]))
            row["last_activity_date"] = row["creation_date"] + lifetime
            for name in (
                "comment_count",
                "favorite_count",
                "accepted_answer_id",
                "owner_user_id",
            ):
                row[name] = self.pick([None, 1, 1, 2, 3, 4, 5])
            if row["creation_date"].year > 2012:
                row["tags"] = row["tags"] and row["tags"].replace("perl", "r")
            if self.sometimes(0.03):
                row["creation_date"] = None
        tag_chain = [
            f"link-{step}|link-{step + 1}" for step in range(9) for _ in range(2 + step)
        ]
        return rows + [
            {"id": 1000 + index, "creation_date": at("2019-12-28"), "tags": tags}
            for index, tags in enumerate([*tag_chain, "alone"])
        ]

    def tables(self) -> dict[str, list]:
        start_dates = ["2022-09-29", "2024-02-28", "2026-06-16"]
        stored = [
            self.question(question_id, start_dates) for question_id in range(300, 360)
        ]
        edited = [
            self.question(question_id, start_dates) for question_id in range(290, 320)
        ]
        lake = [
            {
                **row,
                "tags": row["tags"] and row["tags"].replace("perl", "r"),
                "question_day": self.pick([None, date(2024, 2, 29)]),
                "folder_month": self.pick(
                    [date(2024, 2, 1), date(2026, 6, 1), date(2026, 6, 15)]
                ),
                "file_name": name,
            }
            for name, rows in [
                ("questions.parquet", stored[10:50]),
                ("questions_2026-06-17.parquet", edited),
                ("Questions.parquet", stored[45:52]),
            ]
            for row in rows
        ]
        malformed = [text.encode() for text in UNPARSEABLE_PAYLOADS] + [
            b'{"title": "\xff"}',
            b"\xef\xbb\xbf{}",
        ]
        payloads = malformed + [self.item().encode() for _ in range(400)]
        messages = [
            (message_id, self.moment("2026-06-16", 5), payload)
            for message_id, payload in enumerate(payloads)
        ]
        languages = [
            None,
            "Python",
            "PYTHON",
            "Java ",
            "C#",
            "R",
            "GRÖßE",
            "Makefile",
            "",
        ]
        repositories = ["bot/busy", "Bot/Busy", "a/😀", "a/ｐｙ", "a/b", "c/d"]
        sizes = [None, 0, -5, 10, 30, 2**63 - 1]
        events = [
            (
                event_id,
                self.pick(["PushEvent"] * 4 + ["pushevent"]),
                self.moment(self.pick(["2026-05-31", "2026-06-16"]), 2),
                self.pick(
                    [
                        *repositories,
                        "bot/busy",
                        "no/list",
                        "empty/list",
                        "un/known",
                        None,
                    ]
                ),
                self.pick([None, 1, 2, 3]),
            )
            for event_id in range(150)
        ]
        push_days = [date(year, 2, 1) for year in range(2018, 2025)] + [
            date(2021, 12, 15),
            None,
        ]
        activity = [
            (
                self.pick(push_days),
                self.pick(languages),
                self.pick([None, 0, 5, 5, 80, 300]),
            )
            for _ in range(150)
        ]
        return {
            "public_questions": self.public_questions(),
            "stored_questions": stored,
            "lake_questions": self.with_repeats(lake),
            "question_messages": self.with_repeats(
                [*messages, (-1, at("1969-07-20"), b"{}")]
            ),
            "daily_pages": [self.page(page_id) for page_id in range(80)],
            "backfill_pages": [self.page(page_id) for page_id in range(80)],
            "repo_events": self.with_repeats(events),
            "repo_languages": [("no/list", None), ("empty/list", [])]
            + [
                (
                    name,
                    [
                        None,
                        *((self.pick(languages), self.pick(sizes)) for _ in range(6)),
                    ],
                )
                for name in repositories
            ],
            "push_activity": self.with_repeats(activity),
            "tracked_languages": [
                (name, index // 2) for index, name in enumerate(TRACKED)
            ],
            "backfill_checkpoint": [("java",), ("untracked",)],
            "ai_releases": [
                (1, "early", date(2020, 1, 15)),
                (2, "leap", date(2024, 2, 29)),
                (3, None, date(2024, 2, 29)),
                (4, "future", date(2031, 1, 31)),
                (5, "undated", None),
            ],
        }


def write_edge_case_inputs(data_dir: Path, seed: int = 1) -> str:
    """Shuffle each table and split it into two files so streams can read it in two batches."""
    generator = EdgeCaseGenerator(seed)
    tables = generator.tables()
    for name in INPUT_TABLES:
        generator.random.shuffle(tables[name])
        add_file(data_dir, name, tables[name][0::2])
        add_file(data_dir, name, tables[name][1::2])
    return str(data_dir)
