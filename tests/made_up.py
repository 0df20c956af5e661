"""Small input tables for the tests. All clients, recipients, amounts and malformed values are synthetic."""

import datetime
import itertools
import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fraudsieve.sources.tables import SCHEMAS

NOON = datetime.datetime(2024, 3, 10, 12)
NOT_FINITE = [None, math.nan, math.inf, -math.inf]
UNPARSEABLE_TIMESTAMPS = [
    None,
    "",
    "''",
    "нет даты",
    "2024-02-30 00:00:00.000",
    "2024-03-09 24:00:00.000",
    "2024-03-09",
]
EDGE_CASE_STRINGS = [
    "",
    " ",
    "nan",
    "Z",
    "z ",
    "Ёлка",
    "～",
    "😀" * 40,
    'a;b,"c"\\',
    "two\nlines",
    "cr\r\nlf",
    "lone\rcr",
]


def to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    )


def append_input_file(data_dir, table_name, rows):
    """Append the rows to an input table as a new Parquet part file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow_table(table_name, rows)
    pq.write_table(table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def write_tables(data_dir, tables):
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)


def export(file_id, file_name, feed, lines, line_ending="\n"):
    content = line_ending.join(["Выгрузка", "header", *lines]).encode("cp1251")
    return {
        "file_id": file_id,
        "file_name": file_name,
        "feed": feed,
        "delivered_at": NOON,
        "content": content,
    }


def tree(tree_id, model, round_no, splits, seed):
    rng = random.Random(seed)
    return {
        "tree_id": tree_id,
        "model": model,
        "round_no": round_no,
        "splits": [
            {"feature": feature, "border": border} for feature, border in splits
        ],
        "leaf_values": [round(rng.uniform(-1, 1), 4) for _ in range(2 ** len(splits))],
        "leaf_weights": [float(rng.randint(1, 50)) for _ in range(2 ** len(splits))],
    }


def make_edge_case_tables():
    """Build edge-case tables with band and threshold boundaries, malformed values, ties, duplicates and a hot key."""
    rng = random.Random(7)
    days = [
        "'2024-03-09 00:00:00.000'",
        "2024-03-10 00:00:00.000",
        "''2024-03-11 00:00:00.000''",
    ] * 4
    days += ["'2024-03-10 00:00:00.000'", *UNPARSEABLE_TIMESTAMPS[:5]]
    # 02:30 on 10 March doesn't exist in the test session's time zone.
    hours = (0, 2, 5, 6, 7, 12, 13, 18, 19, 23)
    timestamps = [
        f"'2024-03-{day:02d} {hour:02d}:30:00.000'"
        for day in (9, 10, 11)
        for hour in hours
    ] + UNPARSEABLE_TIMESTAMPS
    amounts = [
        -10000.0,
        -5.0,
        -1.0,
        -0.5,
        0.0,
        1.005,
        1000.0,
        1000.01,
        5000.0,
        2e4,
        5e4,
        50000.01,
        1.5e7,
        *NOT_FINITE,
    ]
    transfers = [
        {
            "txn_id": 2**33 + i,
            "cst_dim_id": rng.choice([1, 1, 1, 2, 3, 4, None, 100 + i]),
            "transdate": rng.choice(days),
            "transdatetime": rng.choice(timestamps),
            "amount": rng.choice(amounts),
            "direction": rng.choice(
                ["hot", rng.choice([None, *EDGE_CASE_STRINGS]), f"rare {i // 4}"]
            ),
            "target": rng.choice([0, 0, 0, 0, 1, 1, None, -1]),
        }
        for i in range(300)
    ]
    recurring_transfer = {
        "cst_dim_id": 9,
        "transdate": days[0],
        "amount": 4150000.25,
        "direction": "rent",
        "target": 1,
    }
    transfers += [
        recurring_transfer | {"txn_id": 2**34 + n, "transdatetime": timestamps[n // 6]}
        for n in range(8)
    ]

    doubles = [-1.0, -0.5, 0.0, 0.5, 0.51, 2.0, 2.5, *NOT_FINITE]
    raw_counts = [
        "0",
        "1",
        " 2 ",
        "2.0",
        "1e0",
        "+3",
        "1,5",
        "inf",
        "NaN",
        "2d",
        "",
        "нет",
        None,
    ]
    values_by_type = {
        "bigint": [0, 5, 6, 7, 8, 300, None],
        "double": doubles,
        "string": raw_counts,
    }
    dtypes = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(SCHEMAS["login_patterns"])
    }
    patterns = [
        {name: rng.choice(values_by_type[dtype]) for name, dtype in dtypes.items()}
        | {
            "profile_id": i,
            "cst_dim_id": rng.choice(
                [1, 2, 3, 5, None, rng.randrange(100, 400), rng.randrange(100, 400)]
            ),
            "transdate": rng.choice(days),
            "last_phone_model_categorical": rng.choice([None, *EDGE_CASE_STRINGS]),
            "last_os_categorical": rng.choice([None, *EDGE_CASE_STRINGS[:4]]),
        }
        for i in range(45)
    ]
    patterns += [
        pattern | {"profile_id": 1000 + pattern["profile_id"]}
        for pattern in patterns[:5]
    ]

    scores = [
        0.0,
        0.001,
        0.02,
        0.1,
        0.15,
        0.3,
        0.49999,
        0.5,
        0.5,
        0.61235,
        0.7,
        0.85,
        1.0,
    ] * 3
    scores += [-1.0, 2.0, *NOT_FINITE]
    score_log = [
        {
            "txn_id": txn_id,
            "holdout": rng.choice(["val", "test"]),
            "label": rng.choice([0, 0, 0, 1, 1, None, -1]),
            "scored_at": NOON + datetime.timedelta(hours=rng.randrange(-30, 30)),
            **{
                f"p_{model}": rng.choice(scores)
                for model in ("main", "net", "a", "b", "c")
            },
        }
        for txn_id in [5, *range(2**33, 2**33 + 300, 2)]
    ]

    searches = [
        None,
        "",
        " ",
        "-7",
        "12 345",
        "9" * 30,
        "последний",
        f"{2**33}.0",
        f"{2**33}\n",
        "٣",
    ]
    searches += [
        template.format(row["txn_id"])
        for row in score_log[:30]
        for template in ("{}", " +00{} ")
    ]

    timestamp = "'2024-03-10 00:00:00.000'"
    transaction_lines = [
        f"1;{timestamp};'2024-03-10 02:30:00.000';12.5;Ёлка №1 ;1",
        f'1.0;{timestamp};{timestamp};1e3;"a;""b""";0.0',
        f'1.5;{timestamp};{timestamp};inf;"";-1',
        f"9007199254740993;{timestamp};{timestamp};1,5;#\\;2",
        f";{timestamp};{timestamp};;;",
        f"2;{timestamp};нет;5;x;0",
        f"2;{timestamp};{timestamp};5;x;0;",
        *(
            "",
            " ",
            ";;;;;",
            "Итого",
            "cst_dim_id;transdate;transdatetime;amount;direction;target",
        ),
    ]
    pattern_line = (
        f'1;{timestamp};"Ёмкор; 7";nan;1; 2 ;+3;.5;5.;1e400;NaN;;нет;1,5;-0.25'
    )
    files = [
        export(9, "b.csv", "transactions", transaction_lines[:1]),
        export(2, "b.csv", "transactions", transaction_lines),
        export(
            3,
            "../_выгрузка: 50%.gz",
            "transactions",
            [*transaction_lines * 2, ""],
            "\r\n",
        ),
        export(
            4,
            "b.csv",
            "patterns",
            [pattern_line, pattern_line, pattern_line[1:], "1;x" + ";" * 13, "1;2"],
        ),
        export(5, "only a header.csv", "patterns", []),
        export(6, "no bytes.csv", "transactions", []) | {"content": b""},
        export(7, "c.csv", "another feed", transaction_lines),
    ]

    splits = [
        ("amount", 1000.0),
        ("hour", 6.0),
        ("amount", 2e4),
        ("recipient_popularity", 2.0),
        ("login_spike", 0.5),
    ]
    trees = [
        tree(100 - i, model, i // 4 + 1, (splits * 2)[i % 5 :][: i % 6 + 1], i)
        for i, model in zip(range(12), itertools.cycle(["main", "a", "c", "retired"]))
    ]
    runs = [("main", 0, 0.2), ("main", 1, 0.3), ("main", 1, 0.4), ("main", 2, None)]
    runs += [("final", 0, 0.5), ("final", 3, 7.0)]
    feature_lines = [
        "\thour ",
        None,
        "",
        "AMOUNT",
        "target",
        "amount\r",
        "hour",
        "gone",
    ]
    return {
        "transfers": transfers,
        "login_patterns": patterns,
        "holdout_scores": score_log + score_log[:20] + score_log[3:4] * 50,
        "case_lookups": [
            {"lookup_id": i, "typed_text": text} for i, text in enumerate(searches)
        ],
        "export_files": files,
        "saved_trees": trees,
        "stored_metrics": [
            {
                "metric_id": i,
                "model": model,
                "saved_at": NOON + datetime.timedelta(day),
                "recall": recall,
            }
            for i, (model, day, recall) in enumerate(runs)
        ],
        "feature_lines": [
            {"line_no": -i, "line_text": text} for i, text in enumerate(feature_lines)
        ],
    }
