"""A small test archive covering the edge cases the schemas allow. All text and data corruption is synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicsieve.sources import schemas

START_TIME = datetime(2024, 3, 4, tzinfo=UTC)

TOPICS = {
    "1": "river flood bridge rescue water levee boats",
    "007": "comet sky tail night telescope orbit",
    "2": "the storm wind roof hail power",
    "3": "vote ballot count queue poll result",
    "4": "fire smoke crews ridge",
    "9": "unlisted folder words here",
}
NOISE_WORDS = "cheap flights hotels coffee monday football recipe garden music sale the and this with".split()

CATALOG = [
    ("1", " river flood ", "binary", ["River", "FLOOD", None, "river"]),
    (
        "007",
        "com\N{LATIN SMALL LETTER E WITH GRAVE}te/#7: \N{SHOOTING STAR}",
        None,
        ["comet"],
    ),
    ("2", "storm_watch", "binary", ["the", "storm"]),
    ("3", "vote", "binary", None),
    ("4", "fire", "binary", ["#fire", "ab", "", "absentword", "smoke"]),
    ("5", "no data", "binary", ["nothing"]),
    ("6", "all positive", "binary", ["same"]),
    ("7", "only malformed", "binary", [None]),
    ("8", "", "binary", ["tiny"]),
    ("10", "no words", "binary", ["word"]),
    ("11", "marked ids", "binary", ["marked"]),
]

EDGE_CASE_LINES = [
    "",
    " ",
    "\t",
    "no tab at all",
    "1-a\t",
    "\ttext without an id",
    "1-b\t\ttwo tabs",
    "1-c\tone\ttwo",
    "1-d\ttrailing tab river flood\t",
    "\N{NO-BREAK SPACE}1-e \t spaces stay\N{IDEOGRAPHIC SPACE}",
    "\N{ZERO WIDTH SPACE}1-f\tnot white space\N{LINE SEPARATOR}",
    "1-g\t!!",
    "1-h\t\N{KELVIN SIGN}elvin \N{LATIN CAPITAL LETTER I WITH DOT ABOVE}stanbul river\N{NO-BREAK SPACE}flood",
    '1-i\t"quoted", \\back\\slash, @user_name://x.example river_flood a_://b',
    "1-j\t" + " ".join(f"long{n % 1500}" for n in range(4000)) + " river flood",
]

EDGE_CASE_SCORES = [
    "Id\tProbability",
    "",
    "1-0",
    "1-0\tnan",
    "1-0\t1.5",
    "1-0\t0,75",
    "1-0\t-0.1",
    "1-0\t.5",
    "1-0\t 0.5",
]
EDGE_CASE_SCORES += [
    "1-1\t0.5",
    "1-2\t3.1e-05 ",
    "1-3\t1\t",
    "1-4\t1E0",
    "1-5\t1e999",
    "1-6\t0.21-7\t0.3",
    "unknown\t0.9",
]

INVALID_FILE_NAMES = [
    "stray.tsv",
    "_hidden",
    "",
    "20240315-120000__x",
    "20240315-120000_1",
]


def generate_text(
    rng: random.Random, topic: str, on_topic: bool, length: int = 4
) -> str:
    words = rng.choices(
        topic.split() if on_topic else NOISE_WORDS, k=length
    ) + rng.choices(NOISE_WORDS, k=2)
    return " ".join(
        rng.choice([word, word, word.title(), f"#{word}", f"{word},"]) for word in words
    )


def tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tweet_lines = []
    judgments = []
    documents = []
    pages = []
    score_lines = []

    def add_tweet_line(collection_id: str, raw_line: str) -> None:
        collected_at = START_TIME + timedelta(hours=rng.randrange(21 * 24))
        delivered_at = START_TIME + timedelta(
            days=(collected_at - START_TIME).days + rng.choice([1, 1, 1, 6])
        )
        tweet_lines.append(
            (
                collection_id,
                raw_line,
                None if rng.random() < 0.05 else collected_at,
                delivered_at,
            )
        )

    for collection_id, topic in TOPICS.items():
        for i in range(
            600 if collection_id == "1" else 250 if collection_id == "007" else 60
        ):
            record_id = f"{collection_id}-{i}"
            on_topic = rng.random() < 0.7
            text = generate_text(rng, topic, on_topic, length=6)
            add_tweet_line(collection_id, f"{record_id}\t{text}")
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                label = (
                    int(on_topic)
                    if rng.random() < 0.85
                    else rng.choice([0, 1, 2, -1, None])
                )
                judgments.append((record_id, label, None))
            for day in rng.sample(range(10, 14), k=rng.randrange(4)):
                probability = round(
                    min(1, max(0, rng.gauss(0.7 if on_topic else 0.3, 0.25))), 2
                )
                score_lines.append(
                    (
                        f"202403{day}-120000_{collection_id}_a name_#1 ",
                        f"{record_id}\t{probability}",
                    )
                )
            if i % 2:
                relevance = rng.choice([None, None, 0.5, 0.7, 0.0])
                documents.append(
                    (
                        record_id,
                        collection_id,
                        rng.choice(["tweet", None]),
                        text,
                        relevance,
                    )
                )
            if i < 50:
                pages.append(
                    (
                        f"{collection_id}-w{i % 45}",
                        collection_id,
                        None,
                        None,
                        f"{text}\n\n\t{text}\r\n",
                    )
                )

    # Add skew: one negative line makes up a third of its collection, and one ID spans many texts and two collections.
    for _ in range(330):
        add_tweet_line("1", "1-0\tRT @spam: win free tickets today river")
    for _ in range(30):
        add_tweet_line(
            rng.choice(["1", "007"]), f"1-1\t{generate_text(rng, TOPICS['1'], True)}"
        )
    for raw_line in EDGE_CASE_LINES:
        add_tweet_line("1", raw_line)
    for i in range(9):
        add_tweet_line("6", f"6-{i}\tsame text")
        add_tweet_line("7", "malformed")
        add_tweet_line("8", f"8-{i}\t{'tiny' if i < 4 else 'other'}")
        add_tweet_line("10", f"10-{i}\t:-)")

    # These lines come first in their files, where a reader would treat the leading U+FEFF as a byte order mark (BOM).
    add_tweet_line("11", "\N{ZERO WIDTH NO-BREAK SPACE}1-1\tmarked")
    add_tweet_line("11", "\N{ZERO WIDTH NO-BREAK SPACE}1-1\tmarked")
    score_lines.append(
        ("20240316-120000_11_marked", "\N{ZERO WIDTH NO-BREAK SPACE}1-1\t0.125")
    )

    score_lines += [
        ("20240315-120000_1_x", raw_line) for raw_line in EDGE_CASE_SCORES * 2
    ]
    score_lines += [
        ("20240315-120000_007_50%+[a]*:\N{SHOOTING STAR}", "1-1\t0.9"),
        ("20240301-000000_6_", "6-1\t0.3"),
    ]
    score_lines += [(name, "1-8\t0.99") for name in INVALID_FILE_NAMES]
    documents += [
        ("a", None, "webpage", "river flood", None),
        ("b", "1", "tweet", None, None),
    ]
    documents += [("c", "1", "", "", None)]
    pages += [("1-w0", "1", None, None, None), ("1-w1", "1", None, None, " ")]

    def make_weights(*entries: tuple | None) -> list:
        return [
            entry and dict(zip(("word", "idf", "coefficient"), entry))
            for entry in entries
        ]

    river_weights = make_weights(
        ("river", 1.5, 0.4), ("flood", 1.0, 0.9), ("flood", 2.0, 0.1)
    )
    river_weights += make_weights(("cheap", 1.1, -0.7), ("the", 0.3, 0.2))
    malformed_weights = make_weights(
        None,
        (None, 1.0, 9.0),
        ("water", None, 9.0),
        ("boats", 1.0, None),
        ("River", 1.0, 9.0),
    )
    return {
        "collections": CATALOG,
        "stop_words": [
            ("The",),
            ("the",),
            ("and",),
            ("THIS",),
            ("with",),
            ("don't",),
            ("a",),
        ],
        "tweet_lines": tweet_lines,
        "webpages": pages + pages[:3],
        "score_lines": score_lines + score_lines[:40],
        "document_store": documents,
        "judgments": judgments + judgments[:20] + [("unknown", 1, START_TIME)],
        "pattern_candidates": [
            (-3, "2", ["wind", "absentword"]),
            (1, "2", ["Storm"]),
            (2, "2", ["storm"]),
            (3, "3", []),
            (4, "3", ["ALL"]),
            (5, "3", ["cheap"]),
            (6, "3", ["vote", None]),
            (7, "1", None),
            (8, "1", ["river", "flood", "bridge", "water", "boats"]),
            (9, "5", ["nothing"]),
            (10, "9", ["words"]),
            (11, "4", [""]),
        ],
        "saved_models": [
            (1, "1", START_TIME + timedelta(days=20), 0.3, river_weights[:1]),
            (
                2,
                "1",
                START_TIME + timedelta(days=20),
                -0.8,
                river_weights + malformed_weights,
            ),
            (3, "1", START_TIME, -0.8, river_weights),
            (
                4,
                "007",
                START_TIME,
                0.0,
                make_weights(("comet", 1e3, 1e3), ("cheap", 1e3, -1e2)),
            ),
            (5, "2", START_TIME, 0.0, None),
            (6, "3", START_TIME, 0.0, []),
            (7, "5", START_TIME, -2.0, river_weights),
            (8, "9", START_TIME, 5.0, river_weights),
            (9, "11", START_TIME, -3.0, []),
        ],
    }


def write(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every archive table as Parquet. Omitted tables are written empty, and omitted columns are null."""
    for name, ddl in schemas.SCHEMAS_BY_TABLE.items():
        schema = StructType.fromDDL(ddl)
        rows = [dict(zip(schema.names, row)) for row in rows_by_table.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)
