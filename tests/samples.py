"""Small input tables covering edge cases. All texts and malformed records are synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

START = datetime(2023, 12, 31, 23, 50, tzinfo=UTC)

_TIME = pa.timestamp("us", "UTC")
_ID, _TEXT = pa.int64(), pa.string()
_COLUMNS = {
    "corpus_lines": {"line_id": _ID, "file_name": _TEXT, "raw_line": _TEXT},
    "corpus_files": {"file_path": _TEXT, "file_bytes": pa.binary()},
    "corpus_docs": {
        "row_id": _ID,
        "doc_id": _ID,
        "body": _TEXT,
        "topics": pa.list_(_TEXT),
        "added_at": _TIME,
    },
    "raw_statuses": {"line_id": _ID, "received_at": _TIME, "raw_line": _TEXT},
    "stream_records": {
        "sequence_no": _ID,
        "shard_id": _TEXT,
        "partition_key": _TEXT,
        "arrived_at": _TIME,
        "payload": pa.binary(),
    },
    "messages": {
        "message_id": _ID,
        "feed": _TEXT,
        "body": _TEXT,
        "posted_at": _TIME,
        "arrived_at": _TIME,
    },
    "snapshot_lines": {"file_path": _TEXT, "raw_line": _TEXT},
}

_WORDS = {
    "positive": "good lovely happy enjoying sunny smiles #joy #Sun café".split(),
    "negative": "bad awful angry failing rainy tears #gloom #Rain not".split(),
    None: "the train trains today meeting's weather @ann #news 2nd is ΟΔΟΣ İstanbul".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "not the",
    "unheard-of wording",
    "x" * 255 + " " + "y" * 256,
    "a@b #a#b ##twice 𝐰#glued é#no #𝐰ow ＯＷ ﬁne",
    "Don't U.S.A. O'Neil’s it's 1,200 ٣ ½ e\N{COMBINING ACUTE ACCENT} 😀 no\xa0break",
    "good bad " * 1500,
    " ".join(f"#t{number}" for number in range(150)) + " #joy",
    " ".join(f"#t{number}" for number in range(70, 200)) + " #gloom bad",
]


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def write_table(path: Path, table_name: str, table_rows: list[tuple]) -> None:
    """Write rows as one Parquet file with the schema of the named input table."""
    columns = _COLUMNS[table_name]
    records = [dict(zip(columns, row)) for row in table_rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), path)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables to a data directory. Omitted tables are written empty."""
    for table_name in _COLUMNS:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def make_xml_record(doc_id: object, body: str, *topics: str) -> str:
    topics_xml = "".join(f"<D>{topic}</D>" for topic in topics)
    return (
        f'<TWEET NEWID="{doc_id}">\n<TOPICS>{topics_xml}</TOPICS>\n'
        f"<TEXT><TITLE>heading</TITLE><BODY>{body}</BODY></TEXT>\n</TWEET>\n"
    )


def message_json(
    content: object, posted_at: datetime = START, **overrides: object
) -> str:
    year, month, day, time = f"{posted_at:%Y %b %d %H:%M:%S}".split()
    fields = {
        "content": content,
        "year": year,
        "month": month,
        "date": day,
        "time": time,
    }
    return json.dumps(fields | overrides)


def status_json(text: object, **overrides: object) -> str:
    fields = {
        "lang": "en",
        "text": text,
        "created_at": "Sun Dec 31 23:50:00 +0000 2023",
    }
    return json.dumps(fields | overrides)


def generate_labelled_texts(count: int, seed: int) -> list[tuple[str, str]]:
    """Generate (label, text) pairs with label-biased words, some too rare to meet `min_df`."""
    rng = random.Random(seed)
    texts = []
    for _ in range(count):
        label, other_label = rng.sample(["positive", "negative"], 2)
        word_pool = 3 * _WORDS[label] + _WORDS[other_label] + 2 * _WORDS[None]
        rare_word = "".join(rng.choices("kuz", k=3))
        texts.append(
            (label, " ".join([*rng.choices(word_pool, k=rng.randint(1, 7)), rare_word]))
        )
    return texts


def corpus_lines() -> list[tuple]:
    texts = enumerate(generate_labelled_texts(80, 1))
    lines = [f"{n % 70}%%%{label}%%%{text}" for n, (label, text) in texts]
    lines += [
        "ItemID%%%Sentiment%%%Text",
        "",
        "5%%%positive",
        '2%%%negative%%%  "so \t\v bad"\r',
        "3%%%Positive%%%hm",
        "4%%%positive%%%a%%%b",
        "6%%%%negative%%%%5%",
        "%%%%%%",
        ' "7"\t<&>\' %%%negative%%%R&D <3 &amp; ]]> é\xa0😀\x85 </TWEET>',
        "8%%%positive%%%bell\x07",
        "9\x0c%%%positive%%%fine",
        lines[0],
    ]
    file_names = ["one.csv", "one.csv", "_two+ 50%.csv", "../sub/ü:3"]
    return [(1000 - n, file_names[n % 4], line) for n, line in enumerate(lines)]


def corpus_files() -> list[tuple]:
    valid_records = [
        make_xml_record(
            n % 75, text.encode("latin-1", "xmlcharrefreplace").decode("latin-1"), label
        )
        for n, (label, text) in enumerate(generate_labelled_texts(90, 2))
    ]
    edge_case_records = [
        make_xml_record(100, "raw & ampersand", "positive"),
        make_xml_record(101, "i <3 it", "positive"),
        make_xml_record(102, "unknown&nbsp;entity", "negative"),
        make_xml_record(
            103,
            " a &amp;amp; b&#x21;\r\nc\xa0 ",
            "other",
            "negative",
            "positive",
            "negative",
        ),
        make_xml_record(104, "padded topic", " positive "),
        make_xml_record("", "", "positive"),
        make_xml_record(105, "no id", "positive").replace("NEWID", "OLDID"),
        '<TWEET NEWID="106"><TOPICS><D>negative</D></TOPICS></TWEET> stray </TWEET>',
        '<TWEET NEWID="107"><PLACES><D>positive</D></PLACES></TWEET>',
        '<TWEET NEWID="108"><TOPICS>',
        make_xml_record(
            109, "swallowed by the unfinished record before it", "positive"
        ),
        make_xml_record(110, "good again", "positive"),
    ]
    files = {
        "data/a.xml": "".join(valid_records[:40]),
        "data/a copy+50%.xml": "".join(valid_records[:5]),
        "data/_rooted.xml": f'<?xml version="1.0"?>\n<CORPUS>{"".join(valid_records[40:])}</CORPUS>',
        "data/odd.xml": "".join(edge_case_records).rstrip(),
        "data/.cut.xml": valid_records[1] + valid_records[2].removesuffix("</TWEET>\n"),
        "data/utf8.xml": make_xml_record(111, "café", "positive")
        .encode("utf-8-sig")
        .decode("latin-1"),
        "data/empty.xml": "",
        "data/upper.XML": valid_records[0],
        "data/backup.xml~": valid_records[0],
        "data/old/nested.xml": valid_records[0],
    }
    return [(path, text.encode("latin-1")) for path, text in files.items()]


def corpus_docs() -> list[tuple]:
    midnight = 600
    batch_times = [
        timestamp_at(-86_400),
        timestamp_at(-86_400),
        timestamp_at(-3_600),
        timestamp_at(midnight),
        timestamp_at(90_000),
    ]
    documents = [
        (n % 110 - 9, t, [label])
        for n, (label, t) in enumerate(generate_labelled_texts(130, 3))
    ]
    documents += [(0, text, ["negative"]) for text in EDGE_CASE_TEXTS]
    documents += [
        (200 + n, "the weather today", topics)
        for n, topics in enumerate(
            [
                None,
                [],
                [None, "negative"],
                ["Positive"],
                [" negative"],
                ["neutral", "positive"],
            ]
            + [["positive", "negative", "positive"], *4 * [["neutral"]]]
        )
    ]
    rows = [
        (n, *document, batch_times[n % 7 % 5]) for n, document in enumerate(documents)
    ]
    return [
        *rows,
        (999, 1, "unlabelled, and earlier than all", ["other"], timestamp_at(-500_000)),
    ]


def raw_statuses() -> list[tuple]:
    lines = [status_json(text) for _, text in generate_labelled_texts(40, 4)]
    lines += [
        status_json(text)
        for text in [*EDGE_CASE_TEXTS, "go\nod\r", 5, ["list"], {"text": "x"}]
    ]
    lines += [status_json("hi", lang=lang) for lang in ("EN", "fr", None, 7)]
    lines += [
        status_json("hi", created_at=time)
        for time in ("a b c d e", "a  b  c ", None, 1)
    ]
    lines += [
        "",
        " \t",
        "null",
        "[]",
        '"text"',
        "{}",
        '{"delete": {"text": "x", "lang": "en"}}',
    ]
    lines += [
        lines[0],
        lines[0][:-1],
        lines[0] + " more",
        lines[0] * 2,
        f"[{lines[0]}]",
    ]
    lines += [f" {lines[0]}\r", lines[0][:-1] + ', "lang": "de"}', lines[0][:-1] + ",}"]
    return [(n, timestamp_at(17.5 * n), line) for n, line in enumerate(lines)]


def stream_records() -> list[tuple]:
    delays = [0, 3, 120, 121, -120, -121, 900_000, -900_000]
    payloads = [
        message_json(text, timestamp_at(15 * n - delays[n % 8])).encode()
        for n, text in enumerate(
            [text for _, text in generate_labelled_texts(50, 5)] + EDGE_CASE_TEXTS
        )
    ]
    timestamp_overrides = [
        {"date": "5"},
        {"date": "005"},
        {"month": "Feb", "date": "30"},
        {"month": "dec"},
        {"year": 2023},
        {"year": "0001"},
        {"time": "24:00:00"},
        {"time": "23:50:00\n"},
        {"time": None},
    ]
    multiline_payload = "\n".join(
        message_json("good", **fields) for fields in timestamp_overrides
    )
    payloads += [
        None,
        b"",
        multiline_payload.encode(),
        b"\n \r\n" + payloads[0] + b"\r\n\n" + payloads[0] + b"\n\n",
        b'{"content": "caf\xe9 \xf0\x9f\x98 \xed\xa0\x80 bad"}',
        b'{"content": 5}\n{"body": {"content": "x"}}\n[1]\n{"content": "cut',
    ]
    records = [
        (n // 3, f"shard-{n % 3}", f"key-{n % 4}", timestamp_at(15 * n), payload)
        for n, payload in enumerate(payloads)
    ]
    return records + records[:4] + 30 * [records[48]] + records[-2:]


def messages() -> list[tuple]:
    texts = [text for _, text in generate_labelled_texts(150, 6)] + EDGE_CASE_TEXTS
    feeds = ["main", "main", None, "Main", ""]
    rows = [
        (
            feeds[n % 5],
            text,
            None if n % 9 == 0 else timestamp_at(700 * n - 5_000 * (n % 4)),
            timestamp_at(700.25 * n),
        )
        for n, text in enumerate(texts)
    ]
    arrival_offsets = [0, 0, 300, 600, 900.000001, 4_100, 4_300, -200_000]
    rows += [
        ("bursts", "bad awful tears", timestamp_at(0), timestamp_at(seconds))
        for seconds in arrival_offsets
    ]
    rows += [
        ("steady", "bad awful", timestamp_at(0), timestamp_at(290 * n))
        for n in range(40)
    ]
    return [(n, *row) for n, row in enumerate(rows)]


def snapshot_lines() -> list[tuple]:
    rng = random.Random(7)
    lines, epoch_ms = [], 1_699_243_100_000
    for n in range(300):
        epoch_ms += rng.choice([10_000, 10_000, 30_000, 30_001, 900_000, 8_000_000])
        snapshot_dir = f"site {n // 200}/sentiment/no_{epoch_ms}"
        lines.append(
            (f"{snapshot_dir}/part-00000", f"({rng.choice([0, 2, 9, 9, 9])},positive)")
        )
        lines += [
            (f"{snapshot_dir}/part-1", f"({count},negative)") for count in range(n % 4)
        ]
    path = lines[0][0]
    lines += [
        (path, line)
        for line in ("", "(5,pos", "(5,Positive)", "(12345678901,negative)")
    ]
    lines += [(path, "(9999999999,negative)"), (path, "(7,positive)\n"), lines[1]]
    lines += [(path.replace("part", "_temporary/part"), "(50,positive)")]
    return [*lines, (f"x/{path}", lines[0][1])]


def build_all_tables() -> dict[str, list[tuple]]:
    builders = (
        corpus_lines,
        corpus_files,
        corpus_docs,
        raw_statuses,
        stream_records,
        messages,
        snapshot_lines,
    )
    return {builder.__name__: builder() for builder in builders}


def build_single_label_tables(label: str | None) -> dict[str, list[tuple]]:
    """Return `build_all_tables()` with corpora in which every document has the given label."""
    texts = list(enumerate(text for _, text in generate_labelled_texts(40, 8)))
    xml = "".join(make_xml_record(n, text, label) for n, text in texts)
    return build_all_tables() | {
        "corpus_lines": [
            (n, "only.csv", f"{n}%%%{label}%%%{text}") for n, text in texts
        ],
        "corpus_files": [("data/only.xml", xml.encode("latin-1", "xmlcharrefreplace"))],
        "corpus_docs": [
            (n, n, text, [label], timestamp_at(-86_400 * (n % 2))) for n, text in texts
        ],
    }
