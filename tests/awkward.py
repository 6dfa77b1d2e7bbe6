"""Small test tables covering edge cases. All data, including the malformed text, is synthetic."""

import datetime as dt
import itertools
from decimal import Decimal
from functools import cache
from math import inf, nan
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

MONDAY = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
MICROSECOND = dt.timedelta(microseconds=1)
WEEK = dt.timedelta(days=7)

_ID = pa.int64()
_REAL = pa.float64()
_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_VECTOR_TYPE = pa.list_(_REAL)
_SPARSE_VECTOR_TYPE = pa.struct(
    {"dim": pa.int32(), "indices": pa.list_(pa.int32()), "vals": _VECTOR_TYPE}
)
COLUMNS = {
    "labeled_vectors": dict(
        vector_id=_ID,
        source_id=_ID,
        observed_at=_TIME,
        arrived_at=_TIME,
        label=_REAL,
        features=_VECTOR_TYPE,
    ),
    "labeled_pairs": dict(
        pair_id=_ID, source_id=_ID, label=_REAL, features=_VECTOR_TYPE
    ),
    "readings": dict(
        reading_id=_ID,
        label=pa.int32(),
        x0=_REAL,
        x1=pa.float32(),
        x2=pa.int32(),
        x3=_ID,
        x4=pa.decimal128(9, 2),
        x5=_REAL,
    ),
    "sparse_vectors": dict(sparse_id=_ID, label=_REAL, features=_SPARSE_VECTOR_TYPE),
    "vector_lines": dict(line_id=_ID, file_name=_TEXT, raw_line=_TEXT),
    "vector_changes": dict(
        change_id=_ID,
        vector_id=_ID,
        changed_at=_TIME,
        is_delete=pa.bool_(),
        features=_VECTOR_TYPE,
    ),
    "entity_vectors": dict(
        entity_id=_ID,
        block_id=_ID,
        category=pa.int32(),
        features=pa.list_(pa.float32()),
    ),
    "pair_judgments": dict(
        judgment_id=_ID, left_id=_ID, right_id=_ID, label=_REAL, judged_at=_TIME
    ),
    "score_log": dict(
        request_id=_ID,
        scorer=_TEXT,
        source_id=_ID,
        scored_at=_TIME,
        score=_REAL,
        label=_REAL,
    ),
    "late_labels": dict(feedback_id=_ID, request_id=_ID, label=_REAL, labeled_at=_TIME),
    "stored_models": dict(
        model_name=_TEXT, d=pa.int32(), weights=_VECTOR_TYPE, intercept=_REAL
    ),
    "deployments": dict(
        deployment_id=_ID,
        source_id=_ID,
        model_name=_TEXT,
        threshold=_REAL,
        valid_from=_TIME,
    ),
}

# Input lines with their expected parse status; None means the line produces no row.
LINES = [
    ("1 1:0.5 2:-2 3:3e-1 4:.25 5:7.", "ok"),
    ("  +1.0\t2:1E+2  \t5:-0\r", "ok"),
    ("-0 0000000000000000000003:1", "ok"),
    ("-1", "ok"),
    ("1 1:0." + "3" * 14_000, "ok"),
    (None, None),
    (" \t\r", None),
    ("  # 1 1:1", None),
    ("\N{BYTE ORDER MARK}1 1:1", "bad_syntax"),
    ("1 1:\N{MINUS SIGN}1", "bad_syntax"),
    ("1\N{NO-BREAK SPACE}1:1", "bad_syntax"),
    ("1 \N{ARABIC-INDIC DIGIT THREE}:1", "bad_syntax"),
    ("1 1:0,5", "bad_syntax"),
    ("1 1:", "bad_syntax"),
    ("1 1:1:1", "bad_syntax"),
    ("1 1:1\n", "bad_syntax"),
    ("1 1:1\r2:1", "bad_syntax"),
    ("1 -1:1", "bad_syntax"),
    ("1 1:1d", "bad_syntax"),
    ("1 1:NaN", "bad_syntax"),
    ("7 9:1e999", "bad_syntax"),
    ("1e999 1:1", "bad_syntax"),
    ("1:1 2:1", "bad_syntax"),
    ("2 9:1", "bad_label"),
    ("0.5 1:1", "bad_label"),
    ("1 0:1", "bad_index"),
    ("1 6:1", "bad_index"),
    ("1 2:1 2:1", "bad_index"),
    ("1 3:1 2:1", "bad_index"),
    ("1 " + "9" * 400 + ":1", "bad_index"),
    ("1" + " 1:1" * 20_000, "bad_index"),
]

_EDGE_CASE_LABELS = [None, nan, inf, 2.0, 0.5, -0.0]
_SOURCE_IDS = [1, 1, 1, 2, 3, None]


def make_invalid_vectors(d: int) -> list:
    bad_value_vectors = [[1.0] * (d - 1) + [value] for value in (None, nan, inf, -inf)]
    return [None, [], [1.0] * (d - 1), [1.0] * (2 * d + 1), *bad_value_vectors]


class _TestDataGenerator:
    """Generates table rows. Values are multiples of 1/16, so that scores and ties are exact."""

    def __init__(self) -> None:
        self.random = np.random.default_rng(7)

    def pick(self, choices):
        return choices[self.random.integers(len(choices))]

    def vector(self, d: int, scale: float = 1.0) -> list[float]:
        return (np.rint(self.random.normal(size=d) * scale * 16) / 16).tolist()

    def label(self, is_positive: bool):
        if self.random.random() < 0.08:
            return self.pick(_EDGE_CASE_LABELS)
        return (
            1.0
            if is_positive != (self.random.random() < 0.1)
            else self.pick([0.0, -1.0])
        )

    def instant(self) -> dt.datetime:
        """Return a random timestamp, usually at UTC midnight or one microsecond before it."""
        midnight = MONDAY + dt.timedelta(days=int(self.random.integers(1, 22)))
        return midnight - self.pick([0 * WEEK, MICROSECOND, dt.timedelta(hours=5)])

    def with_copies(self, rows: list) -> list:
        """Append a few duplicate rows, plus a hot key that makes up a third of the table."""
        return rows + rows[3:60:7] + rows[:1] * (len(rows) // 2)

    def labeled_vectors(self) -> list:
        valid_vectors = [self.vector(5) for _ in range(200)]
        vectors = [
            *valid_vectors,
            *valid_vectors[:10],
            [0.0] * 5,
            [-0.0] * 5,
            [1.0] * 10,
            *make_invalid_vectors(5),
        ]
        rows = []
        for key, x in enumerate(vectors):
            observed_at = self.instant()
            arrived_at = observed_at + self.pick(
                [0 * WEEK] * 4 + [MICROSECOND, WEEK, -WEEK]
            )
            label = self.label(key >= 210 or x[0] * x[1] > 0) if key else 1.0
            observed_at = None if key % 23 == 1 else observed_at
            rows.append(
                (key, self.pick(_SOURCE_IDS), observed_at, arrived_at, label, x)
            )
        rows.append((900, 4, MONDAY, MONDAY, 1.0, self.vector(5)))
        rows += [(key, 5, MONDAY, MONDAY, 0.0, [0.25] * 5) for key in (901, 902, 903)]
        return self.with_copies(rows)

    def labeled_pairs(self) -> list:
        counts = [
            self.random.poisson(1.5, 5 if key % 9 == 0 else 10) for key in range(200)
        ]
        rows = [
            (self.label(x[0] * x[-1] > x[1] * x[-2]), x.astype(float)) for x in counts
        ]
        rows += [
            (1.0, x)
            for x in [[0.0] * 10, *make_invalid_vectors(5), *make_invalid_vectors(10)]
        ]
        return [(key, self.pick(_SOURCE_IDS), *row) for key, row in enumerate(rows)]

    def readings(self) -> list:
        rows = []
        for key in range(160):
            a, b, c, d, e = self.vector(5)
            label = 1 if a * b > 0 else self.pick([0, -1])
            large_values = [
                int(c * 160),
                5 * 10**9 + int(d * 1600),
                Decimal(int(e * 1600)) / 100,
            ]
            rows.append([key, label, a / 1000, b / 3, *large_values, 0.1])
        invalid_cells = [
            (1, 2),
            *((column, None) for column in range(1, 8)),
            (2, nan),
            (3, inf),
        ]
        for row, (column, value) in zip(rows, invalid_cells):
            row[column] = value
        return rows

    def sparse_vectors(self) -> list:
        rows = []
        for count in [0, 0, 1, 64, 65, 256, *self.random.integers(2, 6, 90)]:
            indices = np.sort(
                self.random.choice(256 if count > 8 else 8, count, replace=False)
            )
            vals = self.vector(count)
            rows.append(
                (self.label(np.prod(vals[:2]) > 0), (256, indices.tolist(), vals))
            )
        valid_vals = [1.0, 2.0]
        malformed = [
            None,
            (None, [1, 2], valid_vals),
            (255, [1, 2], valid_vals),
            (256, None, valid_vals),
        ]
        malformed += [
            (256, ix, valid_vals)
            for ix in ([2, 1], [1, 1], [-1, 2], [1, 256], [0, None], [1])
        ]
        malformed += [
            (256, [1, 2], vals) for vals in (None, [1.0], [1.0, None], [nan, 1.0])
        ]
        rows += [
            (1.0, features) for features in [*malformed, (256, [0, 255], [0.0, 2.0])]
        ]
        return [(key, *row) for key, row in enumerate(rows)]

    def vector_lines(self) -> list:
        return [
            (key, f"export-{key % 2}.txt", line)
            for key, (line, _) in enumerate(LINES * 2)
        ]

    def vector_changes(self) -> list:
        features = [
            *(self.vector(5) for _ in range(120)),
            *make_invalid_vectors(5),
            [1.0] * 10,
        ]
        rows = []
        for key, x in enumerate(features):
            vector_id = 7 if key % 3 == 0 else int(self.random.integers(190, 260))
            is_delete = self.random.random() < 0.3
            changed_at = MONDAY + self.pick([0, 1, 2]) * WEEK
            rows.append(
                (key, vector_id, changed_at, is_delete, None if is_delete else x)
            )
        return self.with_copies(rows)

    def entity_vectors(self) -> list:
        centroids = [np.array(self.vector(64, 0.4)) for _ in range(3)]
        valid_vectors = [centroids[key % 3] + self.vector(64, 0.2) for key in range(60)]
        vectors = [
            *valid_vectors,
            *[valid_vectors[0]] * 12,
            [0.0] * 64,
            *make_invalid_vectors(64),
        ]
        block_ids = itertools.chain(
            [9, 8, 8], itertools.cycle([1, 1, 1, 2, 3, 1, None])
        )
        return [
            (key, next(block_ids), None if key % 11 == 10 else key % 3 * 2, x)
            for key, x in enumerate(vectors)
        ]

    def pair_judgments(self) -> list:
        ids = [*range(81), *[5] * 40, None, None, 999]
        pairs = [
            (5, 5),
            (1, 2),
            (2, 1),
            *((self.pick(ids), self.pick(ids)) for _ in range(150)),
        ]
        rows = [
            (
                key,
                u,
                v,
                self.label((u or 0) % 3 == (v or 0) % 3),
                self.pick([self.instant(), None]),
            )
            for key, (u, v) in enumerate(pairs)
        ]
        return self.with_copies(rows)

    def score_log(self) -> list:
        scores = [
            *self.vector(300),
            *[0.0, -0.0, 1.5] * 10,
            None,
            nan,
            inf,
            -inf,
            5e-324,
        ]
        scorers = ["oak"] * 4 + ["Oak", "oak ", "chêne", None]
        rows = [
            (self.pick(scorers), score, self.label((score or 0) > 0.3))
            for score in scores
        ]
        rows[0] = ("oak", 0.25, 1.0)
        rows += [
            ("yes", 1.0, 1.0),
            ("yes", -1.0, 9.0),
            ("no", 1.0, 0.5),
            ("unjudged", 1.0, None),
        ]
        return self.with_copies(
            [
                (key, scorer, self.pick(_SOURCE_IDS), self.instant(), score, label)
                for key, (scorer, score, label) in enumerate(rows)
            ]
        )

    def late_labels(self) -> list:
        requests = [*rows_of("score_log"), (9999, None, None, MONDAY)]
        delays = [-MICROSECOND, 0 * WEEK, WEEK / 7, WEEK, WEEK + MICROSECOND, None]
        rows = []
        for key in range(450):
            request = self.pick(requests) if key % 3 else requests[1]
            delay = self.pick(delays)
            labeled_at = None if delay is None else request[3] + delay
            rows.append((key, request[0], self.label(key % 2 == 0), labeled_at))
        return rows

    def stored_models(self) -> list:
        live_weights = self.vector(25, 0.3)
        return [
            ("quad_live", 5, live_weights, 1.0),
            ("Quad_live", 5, live_weights, 1.0),
            ("quad_next", 5, self.vector(25), 0.5),
            ("pair_live", 5, self.vector(25, 0.1), -1.0),
            ("pair_old", 5, self.vector(25, 0.1), 1.0),
            ("wide_live", 64, self.vector(64**2), -1.75),
            ("sparse_live", 256, self.vector(256**2), 0.125),
            ("", 5, [0.0] * 25, 0.0),
            ("../a b/c=%20*{é}", 1, [-0.0], 5e-324),
            ("short", 5, live_weights[:22], 0.0),
            ("holed", 5, [*live_weights[:24], None], 0.0),
            ("diverged", 5, live_weights, nan),
            ("empty", 0, [], 0.0),
            ("negative", -1, [1.0], 0.0),
        ]

    def deployments(self) -> list:
        model_names = [
            "quad_live",
            "quad_next",
            "pair_old",
            "QUAD_LIVE",
            "short",
            "wide_live",
            "holed",
        ]
        return [
            (
                key,
                self.pick([1, 1, 2, 77]),
                self.pick(model_names),
                threshold,
                self.instant(),
            )
            for key, threshold in enumerate([None, nan, 1.0, -0.5, inf] * 8)
        ]


@cache
def rows_of(name: str) -> list:
    return getattr(_TestDataGenerator(), name)()


def write_file(name: str, rows: list, path: Path) -> None:
    columns = COLUMNS[name]
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def shuffle_and_split(name: str, n_parts: int) -> list[list]:
    """Shuffle a table's rows and split them round-robin into ``n_parts`` lists."""
    rows = rows_of(name)
    order = np.random.default_rng(1).permutation(len(rows))
    return [[rows[i] for i in order[part::n_parts]] for part in range(n_parts)]


def write_all_tables(data_dir: Path) -> None:
    """Write each table as a directory of Parquet part files."""
    for name in COLUMNS:
        for part, rows in enumerate(shuffle_and_split(name, 3)):
            write_file(
                name, rows, data_dir / f"{name}.parquet" / f"part-{part}.parquet"
            )
