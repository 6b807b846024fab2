"""Small edge-case tables with many ties, nulls, duplicates and malformed values.

All data is synthetic, including the malformed JSON and schema strings.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import data_dir

REUSED_TABLES = ["customer", "supplier", "orders", "lineitem", "events"]

# Cover the cutover, a daylight saving time transition, the epoch and both sides of the 24- and 72-hour boundaries.
_BASE_TIMESTAMPS = [
    datetime(2025, 2, 1),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 1, 26),
    datetime(1970, 1, 1),
]
_OFFSETS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (-72, -24, 0, 24, 72)
    for micros in (-1, 0, 1)
]
_STATUSES = [
    "ok",
    "ok",
    "estimated",
    "fault",
    "tamper",
    "OK",
    " ok",
    "",
    "  ",
    "défaut",
    "😀",
    None,
]
_USAGES = [None, -5, 0, 9, 10, 11, 250, 100_000, 100_001]
_KWARGS = [
    None,
    "",
    "null",
    " null ",
    "{}",
    " ",
    "7",
    "[1]",
    '"text"',
    "{bad",
    "{'a': 1}",
    '{"a": 1} x',
    '{"a": 1}}',
]
_KEYS = ["id", "ID", "a", "count", "Count", "foo_column", "gone"]
_KEYS += [[], ["id", "a"], ["id", "Id"], ["id", None], 3, None, [1]]
_SCHEMAS = [
    None,
    "",
    " ",
    "id",
    "id BIGINT,",
    "id DECIMAL(12,2",
    "id INT COMMENT 'open",
    "id bigint not null comment 'a, (b > c'",
    "`a, b` STRUCT<x: INT, y: ARRAY<STRING>> COMMENT '',\n  é decimal(9, 2) NOT NULL",
    "not_null NOSUCHTYPE, comment STRING COMMENT 'not null'",
]
_CONDITIONS = [
    None,
    "",
    "  ",
    "id > 0",
    "id > 1",
    "count <= 1",
    "COUNT<=1",
    " count <= 1 ",
    "count <= 2",
]
_PAYLOADS = [None, "", " ", "null", "[1]", "{}", "7"]
_PAYLOADS += ['{"meter_id":1', '{"meter_id":1,"usage_wh":2} x', "{'meter_id':1}"]


def write(folder: Path, seed: int, size: int = 1) -> str:
    """Write every table that the jobs read, using the schemas of the reference tables."""
    generator = _RowGenerator(seed)
    tables = {
        "meter_reads": generator.with_copies(
            [generator.meter_read(read_id) for read_id in range(400 * size)]
        ),
        "manual_reads": [
            generator.manual_read(read_id) for read_id in range(120 * size)
        ],
        "raw_messages": generator.with_copies(
            [generator.message(message_id) for message_id in range(200 * size)]
        ),
        "meters": [generator.meter(meter_id) for meter_id in range(5 * size)],
        "meter_changes": generator.with_copies(
            [generator.change(change_id) for change_id in range(150 * size)]
        ),
        "fleet_configs": generator.with_copies(
            [generator.config(generator.job_id()) for _ in range(110 * size)]
        ),
        "config_edits": generator.with_copies(
            [generator.edit(edit_id) for edit_id in range(60 * size)]
        ),
        "catalog_columns": generator.catalog() if size else [],
        "run_log": generator.with_copies(
            [row for run_id in range(300 * size) for row in generator.run(run_id)]
        ),
    }
    reference_tables = {
        path.stem: pq.read_table(path)
        for path in Path(data_dir("sf0.001")).glob("*.parquet")
    }
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, reference_tables[name].schema),
            folder / f"{name}.parquet",
        )
    for name in REUSED_TABLES:
        pq.write_table(
            reference_tables[name].slice(0, 200 * size), folder / f"{name}.parquet"
        )
    pq.write_table(reference_tables["job_configs"], folder / "job_configs.parquet")
    return str(folder)


class _RowGenerator(random.Random):
    def maybe(self, value, probability: float = 0.9):
        return value if self.random() < probability else None

    def some(self, factory, max_length: int) -> list | None:
        return self.maybe(
            [self.maybe(factory(), 0.95) for _ in range(self.randint(0, max_length))],
            0.93,
        )

    def with_copies(self, rows: list) -> list:
        rows = rows + self.choices(rows, k=len(rows) // 8) if rows else rows
        return self.sample(rows, len(rows))

    def time(self) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + self.choice(_OFFSETS)

    def state(self) -> dict:
        return {
            "district": self.choice(["north", "north", "North", "", None]),
            "tariff": self.choice(["flat", "flat", None]),
            "max_wh": self.choice([10, 10, 300, None]),
        }

    def read(self, read_id: int) -> dict:
        return {
            "read_id": read_id,
            "meter_id": self.choice([0, 0, 0, 1, 2, 3, 7, 8, None]),
            "read_at": self.maybe(self.time()),
            "received_at": self.time(),
            "usage_wh": self.choice(_USAGES),
            "status": self.choice(_STATUSES),
        }

    def meter_read(self, read_id: int) -> dict:
        return self.read(read_id) | {
            "voltage": self.choice(
                [None, 206.9, 207.0, 230.0, 253.0, 260.0, float("nan"), float("inf")]
            ),
            "device": self.maybe(
                {
                    "model": self.choice(["KV-1", " ", None]),
                    "firmware": self.choice(["1.2.3", "b", None]),
                }
            ),
            "flags": self.some(lambda: self.choice(["cover_open", "low"]), 3),
            "attrs": self.choice(
                [
                    None,
                    "",
                    '{"rssi": -60}',
                    '{"rssi": "weak"}',
                    '{"rssi": -120}',
                    '{"gw',
                    "é" * 300,
                ]
            ),
        }

    def manual_read(self, read_id: int) -> dict:
        return self.read(read_id) | {
            "reader_code": self.maybe("R-1"),
            "device": self.maybe(
                {"model": self.maybe("H"), "battery_pct": self.maybe(40)}
            ),
            "note": self.choice([None, "", 'a "gate",\nshut', "検針"]),
        }

    def message(self, message_id: int) -> dict:
        fields = {
            "meter_id": self.choice([1, 1, 1, "1", 1.0, 2**63, -(2**63), None, [1]]),
            "usage_wh": self.choice([5, 5, -5, 0, True, 2.5, {"wh": 1}]),
            "read_at": self.choice(
                [
                    "2025-03-09T02:30:00",
                    "2024-02-29T00:00:00",
                    "2025-02-29T00:00:00",
                    "2025-01-01",
                    3,
                ]
            ),
            "status": self.choice(["ok", "", 'é "x"\n', 1, None]),
        }
        json_text = (
            " "
            + json.dumps(
                {name: value for name, value in fields.items() if self.random() < 0.9}
            )
            + "\n"
        )
        payload = json_text if self.random() < 0.8 else self.choice(_PAYLOADS)
        return {
            "message_id": message_id,
            "received_at": self.time(),
            "payload": payload,
        }

    def meter(self, meter_id: int) -> dict:
        return {"meter_id": meter_id} | self.state()

    def change(self, change_id: int) -> dict:
        return self.state() | {
            "change_id": change_id,
            "meter_id": self.choice([0, 0, 0, 1, 2, 7, self.randint(9, 30)]),
            "changed_at": self.time(),
            "received_at": self.time(),
            "op": self.choice(["upsert", "upsert", "upsert", "delete", "UPSERT", None]),
        }

    def job_id(self) -> str | None:
        return self.maybe(
            self.choice(["job", "Job", "é", "😀", "￿", "a:b"])
            + str(self.randint(0, 25)),
            0.95,
        )

    def dataset(self, outside: float) -> str | None:
        if self.random() < outside:
            return self.choice(
                [f"ext.raw.t{self.randint(0, 6)}", "EXT.raw.t1", "plain"]
            )
        table_name = f"corp.x.t{self.randint(0, 90)}"
        return self.choice(
            [
                table_name,
                table_name.upper(),
                f"v{self.randint(0, 2)}",
                f"V{self.randint(0, 2)}",
                "v0",
                "v1",
            ]
        )

    def step(self) -> dict:
        function_name = self.choice(
            [
                "donothing_transformation",
                "dummy_transformation",
                "with_primary_key_counts",
            ]
        )
        aliases, kwargs = [self.choice(["df", None])], None
        if function_name == "dummy_transformation":
            aliases, kwargs = ["df1", "df2"], '{"foo": "a", "bar": [1, "b"]}'
        elif function_name == "with_primary_key_counts":
            kwargs = json.dumps({"primary_key_column": self.choice(_KEYS + ["id"] * 6)})
        if self.random() < 0.2:
            aliases = self.choices(
                ["df", "df1", "df2", "DF", "", None], k=self.randint(0, 4)
            )
        if self.random() < 0.2:
            kwargs = self.choice(
                [
                    *_KWARGS,
                    '{"foo": 1e2, "Bar": null, "é": {"x": [true]}, "on": false, "n": "3"}',
                ]
            )
        target_name = self.maybe(self.dataset(outside=0.02), 0.95)
        target_type = (
            self.choice(["table", "materialized_view"])
            if "." in (target_name or "")
            else "temporary_view"
        )
        if self.random() < 0.1:
            target_type = self.choice(
                ["table", "temporary_view", "TABLE", "view", None]
            )
            target_name = self.choice([target_name, "a..b", "a.b", "", "a.b.c.", ".a"])
        sources = [
            {
                "fully_qualified_name": self.maybe(self.dataset(0.45), 0.97),
                "alias": alias,
            }
            for alias in aliases
        ]
        target = {
            "target_type": target_type,
            "fully_qualified_name": target_name,
            "comment": self.choice([None, "", " c "]),
            "schema": self.choice(_SCHEMAS),
            "expectations": self.some(self.rule, 3),
        }
        transformation_id = (
            function_name if self.random() < 0.93 else self.choice([None, "", "other"])
        )
        transformation = {"transformation_id": transformation_id, "kwargs": kwargs}
        return {
            "sources": self.maybe(
                [self.maybe(source, 0.97) for source in sources], 0.97
            ),
            "transformation": self.maybe(transformation, 0.97),
            "target": self.maybe(target, 0.97),
        }

    def rule(self) -> dict:
        return {
            "expectation_type": self.choice(
                ["expect", "expect", "expect_or_drop", "expect_or_fail", "Expect", None]
            ),
            "name": self.choice(["a", "b", None]),
            "condition": self.choice(_CONDITIONS),
        }

    def config(self, pipeline_id: str | None) -> dict:
        return {
            "pipeline_id": pipeline_id,
            "pipeline_name": self.maybe("n"),
            "steps": self.some(self.step, 7),
        }

    def edit(self, edit_id: int) -> dict:
        return self.config(self.choice(["job1", "job1", self.job_id() or "new"])) | {
            "edit_id": edit_id,
            "edited_at": self.time(),
            "edit_kind": self.choice(["put", "put", "put", "delete", "PUT"]),
        }

    def catalog(self) -> list[dict]:
        names = ["a", "B", "count", "foo_column", "É x"]
        types = ["INT", "int", "DECIMAL(9, 2)"]
        return [
            {
                "table_name": table,
                "column_index": index,
                "column_name": name,
                "data_type": self.choice(types),
            }
            for table in [
                "plain",
                "corp.x.t3",
                *(f"ext.raw.t{table_index}" for table_index in range(6)),
            ]
            for index, name in enumerate(
                [self.choice(["id", "Id"]), *self.sample(names, 3)]
            )
        ]

    def run(self, run_id: int) -> list[dict]:
        pipeline_id = self.job_id() or "job0"
        return [
            {
                "run_id": run_id,
                "pipeline_id": pipeline_id,
                "step_index": index,
                "started_at": self.time(),
                "finished_at": self.maybe(self.time()),
                "outcome": self.choice(
                    ["done", "done", "done", "done", "failed", "Done", None]
                ),
                "rows_seen": self.choice([None, 0, 10, 1000]),
                "checks": self.some(
                    lambda: {
                        "name": self.choice(["a", "A", None]),
                        "failed_rows": self.maybe(3),
                    },
                    3,
                ),
            }
            for index in range(self.randint(1, 6))
        ]
