"""Generate a small catalogue with exaggerated data quality issues and skew.

All data, including the corrupt text, is synthetic. One person and one title each account for about
a third of the credits, one row is duplicated hundreds of times, and dump dates differ across tables.
"""

import random
from datetime import date, timedelta

from reelmart.sources.datasets import DATASETS
from tests.support import at

MISSING = [None, "", " ", "\\N", " \\N ", "NULL", "NULL "]
BAD_INTEGERS = [
    "-5",
    "-0",
    "0",
    "+2010",
    "1999",
    "2010.0",
    "12K",
    "\t2010",
    "2010\n",
    "２０１０",
]
BAD_INTEGERS += [
    "2147483647",
    "2147483648",
    "-2147483649",
    "0002010",
    "1e3",
    "0x7DA",
    "+",
    "2_010",
]
BAD_DECIMALS = [
    "-1",
    "0",
    "10",
    "10.1",
    "7,5",
    "NaN",
    "Infinity",
    "7d",
    "1e999",
    "75e-1",
]
BAD_DECIMALS += [".5", "7.", "+8.25", "\t7", "0x1p3", ".", "1.005", "-0.0"]
BAD_TITLES = [
    '"Open',
    'a "b", c',
    "back\\slash\\",
    "None",
    "NA",
    "😀",
    "ｚ",
    "x" * 1000,
    "x" * 1001,
]
BAD_TITLES += [
    "😀" * 1000,
    "two\nlines",
    "car\rriage",
    "\ttabbed\t",
    "#hash",
    " ",
    "null",
]
BAD_GENRES = [
    "Drama,\\N",
    "Drama,, Comedy,Drama",
    ",",
    "drama",
    "\\\\N",
    "NULL,War ",
    "Unknown",
]
BAD_NAMES = ["n" * 500, "n" * 501, "Zoë", "Zoë", "😀", "ｚ"]
BAD_ROLES = ["Director", " director ", "r" * 60]
CHARACTERS = [
    '["A"]',
    '["A"," A ","B"]',
    '["a, \\"b\\u00e9\\""]',
    '[null,"C",""]',
    '[ "D" , "E" ]',
]
CHARACTERS += [
    "[]",
    '["A',
    "Bare",
    '"A"',
    '["A",1]',
    "['A']",
    '["A"]x',
    '[["A"]]',
    '{"a":"b"}',
]
CHARACTERS += ['["A",]', '["\\ud83d\\ude00"]', '["\\\\N","NULL"]', '["bad\\q"]']

GENRES = ["Drama", "Comedy", "War", "Sci-Fi"]
ROLES = ["director", "director", "actor", "actress", "actress", "writer"]

FIRST_DAY = date(2024, 12, 29)
LOAD_DELAYS = [-0.5, 0, 599.999999, 600, 3600.9, 86_399.9, 86_400, 300_000.1]
DUMP_DAYS = {
    "title_basics": [1, 2, 4, 5, 7],
    "title_ratings": [0, 1, 2, 3, 5, 6, 7, 9],
    "title_principals": [1, 2, 4, 5, 7, 8],
    "name_basics": [1, 4, 5, 7, 8, 10],
}
# (dataset, file modification day offset, landing day offset, landing hour)
DELIVERIES = [(name, 0, 0, 1) for name in DATASETS] + [
    ("title_basics", 0, 1, 0),
    ("title_ratings", 1, 1, 23),
    ("title_ratings", 2, 1, 23),
    ("Title_Basics", 2, 2, 1),
    ("title_ratings", 1, 3, 1),
    ("title_basics", 3, 3, 2),
    ("title_principals", 3, 3, 2),
    ("name_basics", -1, 3, 2),
]


class DirtyDataGenerator:
    """Generate the eight test tables deterministically from a seed."""

    def __init__(self, seed: int = 1, num_titles: int = 400, num_people: int = 300):
        self.random = random.Random(seed)
        self.titles = [f"tt{i}" for i in range(num_titles)]
        self.people = [f"nm{i}" for i in range(num_people)]

    def tables(self) -> dict[str, list[tuple]]:
        tables = {
            name: [
                (*fields, day, self._load_time(day))
                for day in (FIRST_DAY + timedelta(offset) for offset in offsets)
                for fields in self._dump(name)
            ]
            for name, offsets in DUMP_DAYS.items()
        }
        return tables | self._landing() | self._drifted_landing()

    def _dump(self, name: str) -> list[tuple]:
        rows = [
            row
            for row_factory in self._makers(name)
            for row in self._versions(row_factory)
        ]
        rows += [rows[0]] * (len(rows) // 3)
        self.random.shuffle(rows)
        return rows

    def _makers(self, name: str) -> list:
        if name == "title_principals":
            return [lambda pair=pair: self._credit(*pair) for pair in self._crews()]
        if name == "name_basics":
            return [lambda key=key: self._person(key) for key in self.people]
        row_factory = self._title if name == "title_basics" else self._rating
        return [lambda key=key: row_factory(key) for key in self.titles]

    def _versions(self, row_factory) -> list[tuple]:
        return [
            row_factory()
            for _ in range(self.random.choices([0, 1, 2, 4], [1, 16, 3, 1])[0])
        ]

    def _crews(self) -> list[tuple[str, str]]:
        pairs = [
            (self.titles[1], nconst) for nconst in self.people[:200] for _ in range(5)
        ]
        for i, tconst in enumerate(self.titles):
            candidates = self.people[i % 50 * 6 :][:6]
            pairs += [
                (tconst, nconst)
                for nconst in random.Random(i).sample(candidates, i % 7)
            ]
            pairs += [(tconst, self.people[1])] * (5 if i % 50 < 30 else 0)
        return pairs

    def _cell(
        self, clean_value: object, dirty_values: list[str] = (), dirt: float = 0.12
    ) -> str | None:
        if self.random.random() >= dirt:
            return str(clean_value)
        return self.random.choice(
            [*MISSING, *dirty_values, f" {clean_value}  ", f"{clean_value} "]
        )

    def _title(self, tconst: str) -> tuple:
        title_rng = random.Random(tconst)
        return (
            self._cell(tconst, dirt=0.03),
            self._cell("movie", ["Movie", "short"]),
            self._cell(f"Film {title_rng.randrange(50)}", BAD_TITLES),
            self._cell("Original", BAD_TITLES),
            self._cell(0, ["1"]),
            self._cell(title_rng.randint(1999, 2008), BAD_INTEGERS),
            self._cell("\\N", BAD_INTEGERS),
            self._cell(title_rng.randint(80, 120), BAD_INTEGERS),
            self._cell(
                ",".join(title_rng.sample(GENRES, title_rng.randint(1, 3))),
                BAD_GENRES,
                0.25,
            ),
        )

    def _rating(self, tconst: str) -> tuple:
        title_rng = random.Random(tconst)
        votes = title_rng.choice(
            [0, 1, 10, 100, 4999, 5000, 10_000, 100_000, 100_000_000]
        )
        return (
            self._cell(tconst, ["tt-unlisted"], 0.03),
            self._cell(title_rng.choice([3.5, 4.0, 6.4, 7.0, 8.0]), BAD_DECIMALS),
            self._cell(votes + self.random.choice([0, 0, 0, 7]), BAD_INTEGERS),
        )

    def _credit(self, tconst: str, nconst: str) -> tuple:
        return (
            self._cell(tconst, ["tt-uncredited"], 0.02),
            self._cell(self.random.randint(1, 11), BAD_INTEGERS),
            self._cell(nconst, dirt=0.03),
            self._cell(ROLES[int(nconst[2:]) % len(ROLES)], BAD_ROLES + ROLES),
            self._cell("\\N", ["novel"]),
            self._cell(self.random.choice(CHARACTERS)),
        )

    def _person(self, nconst: str) -> tuple:
        known_for = [
            self.titles[1],
            *self.random.sample([*self.titles, "tt-x", " ", "\\N"], 2),
        ]
        return (
            self._cell(nconst, dirt=0.03),
            self._cell(
                f"Name {int(nconst[2:]) // 2 % 100}", [*BAD_NAMES, None, None], 0.2
            ),
            self._cell(1950, BAD_INTEGERS),
            self._cell("\\N"),
            self._cell("actor,writer"),
            self._cell(" ,".join(known_for), ["tt-x,tt-x"]),
        )

    def _load_time(self, day: date):
        return at(day, 0) + timedelta(seconds=self.random.choice(LOAD_DELAYS))

    def _landing(self) -> dict[str, list[tuple]]:
        file_ids = self.random.sample(
            range(5_000_000_000, 5_000_000_100), len(DELIVERIES)
        )
        files = [
            (
                7,
                "name_basics",
                "no/lines",
                at(FIRST_DAY - timedelta(9)),
                at(FIRST_DAY, 0),
            )
        ]
        lines = [(8, 2, "a line of an unlisted file")]
        for file_id, (name, modified, landed, hour) in zip(file_ids, DELIVERIES):
            timestamps = at(FIRST_DAY + timedelta(modified)), at(
                FIRST_DAY + timedelta(landed), hour
            )
            files.append((file_id, name, f"landing/{file_id}", *timestamps))
            header = DATASETS[name.lower()].header
            first_line = self.random.choice(
                [[header], [header], [header.upper()], [""], []]
            )
            lines += [(file_id, 1, text) for text in first_line]
            texts = [self._line(fields) for fields in self._dump(name.lower())]
            texts += [
                "",
                " \t ",
                "\t" * 12,
                "\t" * 12 + "x",
                "\r",
                "\x0c",
                "#x",
                '"',
                header,
            ]
            lines += [(file_id, 2 * i, text) for i, text in enumerate(texts, 1)]
        self.random.shuffle(lines)
        return {"landed_files": files, "landed_lines": lines}

    def _drifted_landing(self) -> dict[str, list[tuple]]:
        """Generate deliveries with schema drift: reordered, missing, extra or duplicate columns."""
        files, lines = [], []
        for file_id, (name, modified, landed, hour) in enumerate(DELIVERIES):
            timestamps = at(FIRST_DAY + timedelta(modified)), at(
                FIRST_DAY + timedelta(landed), hour
            )
            files.append((file_id, name, f"drifted/{file_id}", *timestamps))
            schema_columns = DATASETS[name.lower()].columns
            columns = [*schema_columns[: -1 if file_id % 3 else None], "note", "note"]
            columns += schema_columns[1:2] * (file_id % 6 == 0)
            self.random.shuffle(columns)
            header = "\t".join(
                f" {column.title().replace('_', '')}" for column in columns
            )
            rows = (
                dict(zip(schema_columns, fields))
                for fields in self._dump(name.lower())[:300]
            )
            texts = [
                header,
                "",
                *(self._line(tuple(map(row.get, columns))) for row in rows),
            ]
            line_ending = "\r" * (file_id % 2)
            lines += [
                (file_id, line_no, text + line_ending)
                for line_no, text in enumerate(texts, 1)
            ]
        return {"drifted_files": files, "drifted_lines": lines}

    def _line(self, fields: tuple) -> str:
        fields = [(field or "").replace("\n", " ") for field in fields]
        return "\t".join(
            self.random.choices([fields, fields[:-2], [*fields, "x"]], [30, 1, 1])[0]
        )
