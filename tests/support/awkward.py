"""Generate a small warehouse of edge-case rows. All values and data corruption are synthetic."""

from __future__ import annotations

import gzip
import random
import shutil
import struct
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import wire
from tests.support.plain import RAW_FEATURE_KINDS, extract_raw_features

NAN, INF = float("nan"), float("inf")
EDGE_CASE_FLOATS = [None, NAN, INF, -INF, 0.0, -0.0, -4.5, 1e6, 1e-9]
EDGE_CASE_INTS = [None, 0, -1, 99, 2**40]
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "cash",
    "Cash ",
    "a,b",
    'say "hi"',
    "two\nlines",
    "cr\r",
    "it's",
    "é",
]
EDGE_CASE_STRINGS += ["é", "￿", "🚕", "x" * 1600, "back\\slash", "Overall", "nul\0"]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(2018, 3, 11, 2, 30),
    datetime(2018, 12, 31, 23, 59, 59, 999999),
]
COPIED_TABLES = ("saved_transform", "saved_weights", "lineitem", "orders")


def write_warehouse(output_dir: Path, source_dir: Path, empty: bool = False) -> str:
    """Write synthetic tables using the schemas in ``source_dir`` and copy ``COPIED_TABLES`` unchanged."""
    generator = _TestDataGenerator()
    tables = {
        "taxi_trips": generator.with_copies([generator.trip() for _ in range(900)]),
        "births": generator.with_copies([generator.birth() for _ in range(700)]),
        "trip_feature_lists": [generator.list_example(i) for i in range(400)],
        "score_requests": generator.with_copies(
            [generator.request(i) for i in range(200)]
        ),
        "prediction_log": generator.with_copies(
            [generator.prediction(i) for i in range(600)]
        ),
        "example_files": generator.example_files(),
    }
    for name, rows in tables.items():
        table = pa.Table.from_pylist(
            [] if empty else rows, pq.read_schema(source_dir / f"{name}.parquet")
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    for name in COPIED_TABLES:
        shutil.copyfile(source_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    return str(output_dir)


class _TestDataGenerator(random.Random):
    def __init__(self):
        super().__init__(7)

    def mostly(self, default, edge_cases, edge_case_rate=0.12):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def with_copies(self, rows):
        """Add duplicates in random order, skewing the data so one row makes up about a third of it."""
        rows = rows + self.sample(rows, 20) + [rows[0]] * (len(rows) // 2)
        return self.sample(rows, len(rows))

    def time(self):
        return datetime(2017, 1, 1) + timedelta(seconds=self.uniform(0, 6e7))

    def trip(self):
        fare = self.randrange(300, 4000) / 100
        payment = self.choice(["Cash", "Card", "Card", "App"])
        tip = (
            0.0 if payment == "Cash" else fare * self.choice([0.1, 0.2, 0.2, 0.25, 0.3])
        )
        row = {
            "unique_key": self.mostly(
                self.randbytes(self.randrange(2, 70)).hex(), EDGE_CASE_STRINGS[1:], 0.04
            ),
            "taxi_id": self.mostly(f"taxi {self.randrange(60)}", EDGE_CASE_STRINGS),
            "trip_start_timestamp": self.mostly(self.time(), EDGE_CASE_TIMESTAMPS),
            "trip_seconds": self.mostly(self.randrange(60, 3000), EDGE_CASE_INTS[:-1]),
            "trip_miles": self.mostly(self.uniform(0, 20), [*EDGE_CASE_FLOATS, 1e39]),
            "fare": self.mostly(fare, EDGE_CASE_FLOATS),
            "tips": self.mostly(tip, EDGE_CASE_FLOATS),
            "payment_type": self.mostly(payment, EDGE_CASE_STRINGS),
            "company": self.mostly(
                f"company {int(self.paretovariate(0.4))}", EDGE_CASE_STRINGS
            ),
            "pickup_census_tract": self.mostly(
                98700010000 + self.randrange(9), EDGE_CASE_INTS[:1]
            ),
            "dropoff_census_tract": None,
            "pickup_community_area": 8,
            "dropoff_community_area": self.mostly(
                self.randrange(1, 78), [*EDGE_CASE_INTS, -(2**63)]
            ),
        }
        for prefix in ("pickup", "dropoff"):
            row[f"{prefix}_latitude"] = self.mostly(
                self.uniform(46.1, 46.5), EDGE_CASE_FLOATS, 0.4
            )
            row[f"{prefix}_longitude"] = self.mostly(
                self.uniform(-33.9, -33.5), EDGE_CASE_FLOATS
            )
        return row

    def birth(self):
        return {
            "year": self.mostly(self.randrange(1978, 2011), [None, 2008, 2005]),
            "month": self.mostly(self.randrange(1, 13), EDGE_CASE_INTS),
            "weight_pounds": self.mostly(
                self.uniform(3, 11), [None, NAN, INF, -INF, 0.0, -0.0, 7.0]
            ),
            "is_male": self.choice([True, False, None]),
            "mother_age": self.mostly(self.randrange(15, 45), EDGE_CASE_INTS[:-1]),
            "mother_race": self.mostly(
                self.choice([*range(9), 18, 28, 39, 48]), EDGE_CASE_INTS
            ),
            "plurality": self.mostly(self.choice([1, 1, 1, 2]), EDGE_CASE_INTS[:-1]),
            "gestation_weeks": self.mostly(self.randrange(29, 43), EDGE_CASE_INTS[:-1]),
        }

    def list_example(self, index):
        split = self.choice(["train", "train", "eval"])

        def sample_list(make_value, edge_cases, lengths=(1,)):
            values = [
                self.mostly(make_value(), edge_cases)
                for _ in range(self.choice(lengths))
            ]
            return self.mostly(values, [None, []])

        def inject_eval_anomalies(values):
            return self.mostly(
                values, [None, [], values * 2, [None]], 0.3 * (split == "eval")
            )

        return {
            "example_id": index - 5,
            "split": split,
            "trip_start_hour": inject_eval_anomalies([self.randrange(24)]),
            "trip_seconds": sample_list(
                lambda: 300, EDGE_CASE_INTS, (1,) if split == "train" else (1, 2)
            ),
            "route_areas": sample_list(
                lambda: self.randrange(77), EDGE_CASE_INTS, (0, 3, 3, 3, 200)
            ),
            "fare": sample_list(self.random, EDGE_CASE_FLOATS, (1, 1, 1, 2)),
            "tolls": None if split == "train" else [0.0],
            "pickup_point": inject_eval_anomalies(
                [self.random(), None, self.mostly(1.5, [NAN])]
            ),
            "leg_miles": sample_list(self.random, EDGE_CASE_FLOATS, (0, 3, 3, 3, 200)),
            "payment_type": sample_list(lambda: "Cash", EDGE_CASE_STRINGS),
            "company": sample_list(
                lambda: f"company {self.randrange(130)}", EDGE_CASE_STRINGS
            ),
            "surcharges": sample_list(
                lambda: self.choice(["pet", "night"]), EDGE_CASE_STRINGS, (0, 1, 4, 40)
            ),
        }

    def request(self, request_id):
        features = extract_raw_features(self.trip())
        features["trip_start_hour"] = self.mostly(
            features["trip_start_hour"], EDGE_CASE_INTS
        )
        return {"request_id": request_id, "sent_at": self.time(), **features}

    def prediction(self, prediction_id):
        probability = self.choice(
            [self.random(), self.randrange(17) / 16, self.randrange(200) / 199]
        )
        return {
            **extract_raw_features(self.trip()),
            "prediction_id": prediction_id,
            "model_id": self.mostly(self.choice(["a", "007"]), ["", "b/c=d", "A"]),
            "scored_at": self.choice(EDGE_CASE_TIMESTAMPS[1:]),
            "trip_start_hour": self.mostly(self.randrange(4, 8), EDGE_CASE_INTS),
            "logit": self.mostly(self.gauss(0, 2), [None, NAN, INF, 800.0, -800.0]),
            "probability": self.mostly(
                probability, [*EDGE_CASE_FLOATS, 0.5, 1.0, 1e-30]
            ),
            "label": self.mostly(int(self.random() < probability), EDGE_CASE_INTS),
        }

    def payload(self):
        entries = []
        for name, value in extract_raw_features(self.trip()).items():
            values = self.choice([None, []]) if value is None else [value]
            entries.append(
                (
                    name,
                    wire.feature(RAW_FEATURE_KINDS[name], values, self.random() < 0.8),
                )
            )
        anomalies = [
            ("payment_type", wire.feature("bytes", ["Cash", "Card"])),
            ("company", wire.feature("bytes", [b"\xed\xa0\x80"])),
            ("pickup_census_tract", wire.feature("bytes", ["98700010000"])),
            ("tips", wire.feature("int", [1, 2])),
            ("fare", wire.feature("int", [])),
            ("route_areas", wire.feature("int", [3, -1, 3], packed=False)),
            ("Fare", wire.feature("float", [NAN, INF])),
            ("blob", wire.feature("bytes", [b"\xff"])),
            ("nothing", wire.feature("bytes", [])),
            ("never", b""),
        ]
        entries = self.sample(entries, self.mostly(18, [17, 0], 0.05))
        return wire.example(
            entries + self.mostly([], [[entry] for entry in anomalies], 0.2)
        )

    def example_files(self):
        def make_records(count):
            return b"".join(wire.record(self.payload()) for _ in range(count))

        def flip_bit(data, offset):
            return data[:offset] + bytes([data[offset] ^ 1]) + data[offset + 1 :]

        valid_records = make_records(4)
        oversized_header = struct.pack("<Q", 2**63) + struct.pack(
            "<I", wire.masked_crc(struct.pack("<Q", 2**63))
        )
        uncompressed = [
            *(make_records(count) for count in (0, 1, 30, 60, 200)),
            make_records(1) * 100,
            wire.record(b""),
            valid_records[:-1],
            valid_records + valid_records[:11],
            valid_records + oversized_header,
            valid_records + flip_bit(valid_records, 5),
            valid_records + flip_bit(valid_records, 9),
            valid_records + flip_bit(valid_records, 40),
            valid_records + wire.record(b"no example") + valid_records[:20],
        ]
        gzipped = gzip.compress(valid_records)
        contents = [
            *map(gzip.compress, uncompressed),
            gzipped + gzipped,
            b"",
            gzipped[:-3],
            valid_records,
            gzipped + b"x",
        ]
        return [
            {
                "file_path": f"{split}/part {index}.tfrecord.gz",
                "split": split,
                "file_bytes": content,
            }
            for split in ("train", "eval")
            for index, content in enumerate(
                [*contents, gzip.compress(make_records(80))]
            )
        ]
