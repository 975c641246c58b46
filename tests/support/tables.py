"""Small synthetic test tables. All names, files and scores are fake; some are deliberately invalid."""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tabvote.passengers import LABELLED_LAYOUT, UNLABELLED_LAYOUT

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<double>": pa.list_(pa.float64()),
}
SCHEMAS = {
    "passengers_train": LABELLED_LAYOUT.schema,
    "passengers_test": UNLABELLED_LAYOUT.schema,
    "uploads": "upload_id bigint, route string, file_name string, received_at timestamp_ntz",
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "member_scores": "run_id bigint, passenger_id bigint, model_name string, prediction double, "
    "probability array<double>, scored_at timestamp_ntz",
    "outcomes": "passenger_id bigint, survived int, reported_at timestamp_ntz",
    "fold_scores": "search_id bigint, model_name string, grid_index int, params string, "
    "is_default boolean, fold_no int, accuracy double, precision_score double, "
    "recall_score double, f1_score double, auc_score double",
    "orders": "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
    "o_orderpriority string, o_comment string",
}

START = datetime(2024, 5, 1)
LARGEST_INT = 2**31 - 1

EDGE_CASE_PASSENGERS = [
    {"full_name": None, "sex": None, "pclass": None},
    {"full_name": "", "cabin": "", "embarked": "", "ticket": ""},
    {"full_name": "Doe, Col. and Lady. Kim", "cabin": " B7"},
    {"full_name": "Doe, Mlle. Mlle. Sir. Eve", "cabin": "B57 B59"},
    {"full_name": "Doe, Dona. Ana", "cabin": "😀1"},
    {"full_name": "DOE, MR. X and Mr Y", "sex": "Male", "embarked": "s"},
    {"full_name": ' Doe,\nRev. "Ned" \\ ', "sex": "female ", "age": None},
    {"full_name": "Å" * 5000 + "xDr.", "age": -1.0, "fare": 0.0},
    {"sibsp": None, "parch": 2, "age": 112.0, "fare": 300.0},
    {"sibsp": 0, "parch": None, "age": 8.0, "fare": 512.3292},
    {"fare": None, "embarked": None, "ticket": None, "age": 60.0},
    dict.fromkeys(UNLABELLED_LAYOUT.names[1:]),
]


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    fields = (field.split() for field in SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def make_passenger(passenger_id: int) -> dict:
    """Generate a labelled passenger whose survival depends on sex, class and age, plus noise."""
    rng = random.Random(passenger_id)
    is_female = rng.random() < 0.4
    pclass = rng.choice([1, 2, 3, 3])
    age = rng.randrange(1, 70)
    titles = (
        ["Mrs.", "Miss.", "Miss.", "Mme."]
        if is_female
        else ["Mr.", "Mr.", "Master.", "Capt."]
    )
    log_odds = 5 * is_female - 1.5 * (pclass - 2) - (age - 35) / 8 - 2.5
    return {
        "passenger_id": passenger_id,
        "survived": int(rng.random() < 1 / (1 + math.exp(-log_odds))),
        "pclass": pclass,
        "full_name": f"Family{passenger_id}, {rng.choice(titles)} Given",
        "sex": "female" if is_female else "male",
        "age": float(age) if rng.random() < 0.85 else None,
        "sibsp": rng.choice([0, 0, 0, 1, 3]),
        "parch": rng.choice([0, 0, 0, 2]),
        "ticket": "CHARTER" if rng.random() < 0.34 else f"T{passenger_id // 2}",
        "fare": rng.randrange(20, 200) / pclass,
        "cabin": rng.choice([None, None, f"{rng.choice('ABC')}{rng.randrange(30)}"]),
        "embarked": rng.choice("SSSCQ"),
    }


def passengers(first_id: int, n: int) -> list[dict]:
    """Generate n regular passengers followed by the edge cases, which have 64-bit IDs."""
    edge_cases = [
        make_passenger(2**40 + first_id + i) | row
        for i, row in enumerate(EDGE_CASE_PASSENGERS)
    ]
    return [*(make_passenger(first_id + 3 * i) for i in range(n)), *edge_cases]


def csv_lines(rows: list[dict], columns, quoting: int = csv.QUOTE_MINIMAL) -> list[str]:
    buffer = io.StringIO()
    writer = csv.writer(buffer, quoting=quoting, lineterminator="\n")
    writer.writerow(column.header for column in columns)
    writer.writerows([row[column.name] for column in columns] for row in rows)
    return buffer.getvalue().splitlines()


def _make_uploads() -> tuple[list[dict], list[dict]]:
    def make_rows(first_id: int, n: int, **overrides) -> list[dict]:
        return [make_passenger(i) | overrides for i in range(first_id, first_id + n)]

    header = "PassengerId,Pclass,Name,Sex,Age,SibSp,Parch,Fare,Embarked"
    files = {
        1: ("predict", 1, csv_lines(make_rows(1, 3), UNLABELLED_LAYOUT)),
        2: ("predict", 1, ["<table>", "<tr>"]),
        3: ("predict", 10, csv_lines(make_rows(4, 2), UNLABELLED_LAYOUT)),
        4: ("train", 10, csv_lines(make_rows(1, 40, survived=0), LABELLED_LAYOUT)),
        5: (
            "predict",
            10,
            csv_lines(make_rows(1, 3, fare=1.5) * 2, list(UNLABELLED_LAYOUT)[::-1]),
        ),
        6: (
            "train",
            30,
            csv_lines(make_rows(50, 3) + make_rows(53, 1, survived=2), LABELLED_LAYOUT),
        ),
        7: (
            "Train",
            31,
            csv_lines(make_rows(60, 4, survived=7), LABELLED_LAYOUT, csv.QUOTE_ALL),
        ),
        8: ("train", 40, csv_lines(make_rows(70, 3), UNLABELLED_LAYOUT)),
        9: (
            "train",
            50,
            csv_lines(make_rows(30, 20, survived=1, age=None), LABELLED_LAYOUT),
        ),
        2**40: ("predict", 5, csv_lines(make_rows(1, 2, fare=9.0), UNLABELLED_LAYOUT)),
        11: ("predict", 60, [header]),
        12: ("predict", 60, []),
        13: ("predict", 61, [None, "1,3,A,male,1,0,0,1,S"]),
        14: ("predict", 61, ["", "1,3,A,male,1,0,0,1,S"]),
        15: ("predict", 62, ['"PassengerId,Name', "1,A"]),
        16: ("predict", 62, [header.replace(",", ";"), "1;3;A;male;1;0;0;1;S"]),
        17: ("predict", 63, ["PassengerId,Age", "80,4", "5000000000,4.5"]),
        18: (
            "predict",
            70,
            [
                f',{header},Age,"say ""hi"""',
                'x,90,3," Doe, Mr. ""Al"" ",male,NaN,0,0,"NaN",,old,',
                "",
                f'x,-091,-0,"{"é," * 3000}",NaN,-1.50,{LARGEST_INT},"",007,"",,""""',
            ],
        ),
        19: (
            "predict",
            71,
            [
                header,
                "100,3,A,male,1,0,0,1,S",
                None,
                '101,3,"A"B,male,1,0,0,1,S',
                '102,3,A"B,male,1,0,0,1,S',
                '103,3,"cut off',
                "104,3,A,male,1,0,0,1",
                "105,3,A,male,1,0,0,1,S,",
                ",3,A,male,1,0,0,1,S",
                header,
                *(
                    f"106,3,A,male,{age},0,0,1,S"
                    for age in ("1.", ".5", "1e3", " 1", "9" * 400)
                ),
                *(
                    f"107,{c},A,male,1,0,0,1,S"
                    for c in ("+1", "1.0", "NaN", "٣", LARGEST_INT + 1)
                ),
                f"{2**63},3,A,male,1,0,0,1,S",
            ],
        ),
    }
    uploads = [
        {
            "upload_id": upload_id,
            "route": route,
            "file_name": f"{upload_id}.csv" if upload_id % 3 else None,
            "received_at": START + timedelta(hours=hours),
        }
        for upload_id, (route, hours, _) in files.items()
    ]
    lines_by_upload = {
        upload_id: file_lines for upload_id, (*_, file_lines) in files.items()
    }
    lines_by_upload[99] = csv_lines(make_rows(200, 2), UNLABELLED_LAYOUT)
    lines = [
        {"upload_id": upload_id, "line_no": line_no, "line_text": line}
        for upload_id, file_lines in lines_by_upload.items()
        for line_no, line in enumerate(file_lines, start=1)
        if line is not None
    ]
    return uploads + uploads[3:6], lines + lines[::7]


def score(
    run_id: int, passenger_id: int, model_name: str, p: float, hours: int = 0
) -> dict:
    return {
        "run_id": run_id,
        "passenger_id": passenger_id,
        "model_name": model_name,
        "prediction": float(p > 0.5),
        "probability": [1 - p, p],
        "scored_at": START + timedelta(hours=hours),
    }


def _make_scores_and_outcomes(rng: random.Random) -> tuple[list[dict], list[dict]]:
    scores = [
        score(
            run_id,
            passenger_id,
            model,
            rng.randrange(11) / 10,
            rng.choice([0, 23, 24, 70]),
        )
        for run_id, n in ((1, 60), (2, 20), (2**40, 1))
        for passenger_id in range(n)
        for model in ("gbt", "rf", "mlp")
        if rng.random() < 0.9
    ]
    split_vote = [
        score(3, 1, model, p) for model, p in (("gbt", 0.4), ("rf", 0.3), ("mlp", 0.95))
    ]
    tie = [score(3, 2, "gbt", 0.25), score(3, 2, "GBT", 0.75)]
    outcomes = [
        {
            "passenger_id": passenger_id,
            "survived": rng.randrange(2),
            "reported_at": START,
        }
        for passenger_id in [*range(50), 777]
    ]
    return (
        scores + scores[::9] + split_vote * 2 + tie + scores[:1] * 150,
        outcomes + outcomes[:5],
    )


def _make_search_log(rng: random.Random) -> list[dict]:
    grids = {
        (1, "gbt"): [[0.7, 0.8, 0.9], [0.9, 0.8, 0.7 + 1e-10], [0.8, 0.7, 0.9 - 1e-3]],
        (1, "rf"): [
            [0.6, 0.6, 0.6],
            [0.99, None, 0.99],
            [0.7, 0.5, 0.6],
            [0.7, 0.7, 0.5],
            [0.98],
        ],
        (2, "rf"): [[0.6, 0.6], [0.7, 0.7], [None, 0.9]],
        (2, "mlp"): [[0.6, None], [0.7]],
        (3, "mlp"): [[None, None]],
        (4, "gbt"): [
            [rng.randrange(70, 75) / 100 for _ in range(5)] for _ in range(20)
        ],
    }
    fold_scores = [
        {
            "search_id": search_id,
            "model_name": model,
            "grid_index": index,
            "params": f'{{"depth": {index}}}',
            "is_default": index in (2, 7),
            "fold_no": fold,
            "accuracy": accuracy,
            **{
                metric: rng.random() if search_id == 4 and fold else None
                for metric in (
                    "precision_score",
                    "recall_score",
                    "f1_score",
                    "auc_score",
                )
            },
        }
        for (search_id, model), grid_points in grids.items()
        for index, accuracies in enumerate(grid_points)
        for fold, accuracy in enumerate(accuracies)
    ]
    return fold_scores + fold_scores[::4]


def _make_orders() -> list[dict]:
    prices = [10.0, 20.0, 60.0, 30.0, None, math.nan, math.inf, -math.inf]
    statuses = ["O", "F", "O", "F", None, None, None, ""]
    priorities = ["2-HIGH", "1-URGENT", None, "", "é", "2-HIGH", "😀", "～"]
    columns = ("o_totalprice", "o_orderstatus", "o_orderpriority")
    return [
        {"o_orderkey": i, "o_custkey": i or None, **dict(zip(columns, values))}
        for i, values in enumerate(zip(prices, statuses, priorities))
    ]


def make_edge_case_tables() -> dict[str, list[dict]]:
    """Build all tables in random row order. Scoring rows keep their label, but it is not written."""
    rng = random.Random(5)
    unseen_value_rows = [
        make_passenger(9001)
        | {"pclass": 4, "sex": "FEMALE", "embarked": "X", "age": None},
        make_passenger(9002) | {"sibsp": LARGEST_INT, "parch": LARGEST_INT},
    ]
    test = passengers(5000, 200) + unseen_value_rows
    uploads, lines = _make_uploads()
    scores, outcomes = _make_scores_and_outcomes(rng)
    tables = {
        "passengers_train": passengers(1, 600),
        "passengers_test": test + test[::25],
        "uploads": uploads,
        "upload_lines": lines,
        "member_scores": scores,
        "outcomes": outcomes,
        "fold_scores": _make_search_log(rng),
        "orders": _make_orders(),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
