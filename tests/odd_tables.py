"""Generate small versions of the standard tables in which nearly every value is an edge case.

All data is synthetic, including the malformed JSON and log text. Only key and required-column
constraints are guaranteed to hold.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from loadbay.functions.names import as_schema
from loadbay.queries.tables import SCHEMAS
from loadbay.reports.deliveries import DELIVERY_STATUSES

_TICK = timedelta(microseconds=1)
_MIDNIGHTS = [datetime(2024, 1, day) for day in (1, 8, 21, 24, 29, 30, 31)] + [
    datetime(2024, 2, day) for day in (1, 2, 12, 15)
]
EVENT_TIMES = [
    *(
        midnight + offset
        for midnight in _MIDNIGHTS
        for offset in (-_TICK, 0 * _TICK, _TICK)
    ),
    datetime(2024, 1, 16, 22),
    datetime(2024, 1, 31, 12, 30, 0, 120000),
    # This time falls in the America/New_York DST gap.
    datetime(2023, 3, 12, 2, 30),
]
TIMES = [
    *EVENT_TIMES,
    None,
    None,
    datetime(1969, 12, 31, 23, 59, 59, 500000),
    datetime(9999, 1, 1),
]
LABELS = [
    *(
        "20240101",
        "20240115",
        "20240116",
        "20240124",
        "20240129",
        "20240207",
        "20240214",
    ),
    *("20240130", "20240130", "20240131", "20240131", "20240131"),
    *("2024-01-31", "20240230", "202401305", "a/b=c%20+d", ""),
]
KEYS = [
    None,
    "",
    "k",
    "K",
    "k ",
    "é" * 65,
    *["hot0f"] * 12,
    *(f"key{n:02x}" for n in range(20)),
]
FIRMS = [None, "", "7", "zz", "a3f", "a3F", "3f ", "ab\n", "１２", "f00", "-1", "😀ff"]
TEXTS = [
    None,
    "",
    " x ",
    'a"b',
    "\\N",
    "a\x01b",
    "a\nb",
    "a\rb",
    "a\tb\\",
    "岚汐😀",
    "plain",
    "plain",
]
CAPITALS = [
    None,
    "0",
    "-0.000001",
    "999999999999.999999",
    "-1000000000000",
    "9" * 32 + ".999999",
]
DATES = [None, date(2024, 2, 29), date(1900, 1, 1), date(9999, 12, 31)]
SHARDS = [
    *(
        ("stay", f"booking_{suffix}")
        for suffix in ("0", "15", "16", "07", "other", "bak")
    ),
    *(
        ("stay_3", "booking_7"),
        ("stay_other", "booking_other"),
        ("stay_4", "booking_0"),
    ),
    *(
        ("agent_east", "booking_web"),
        ("agent_west", "booking_app"),
        ("agentx", "booking_web"),
    ),
    *(
        ("journal", f"booking_{day}")
        for day in ("20231231", "20240130", "20240131", "20240201")
    ),
    *(
        ("journal", f"booking_{day}")
        for day in ("20240121", "20240122", "20240128", "20240129")
    ),
    *(("archive", f"booking_{month}") for month in ("202311", "202312", "202402")),
    *(
        ("inn", f"booking{suffix}")
        for suffix in ("", "", "_0", "_1", "_2", "_02", "_-1", "_1_1")
    ),
]
JSON_VALUES = [
    *(
        "null",
        '""',
        "7",
        '"7"',
        '"-007"',
        "7.0",
        "1e2",
        "3000000000",
        "1" + "0" * 45,
        '" 7"',
    ),
    *("2.5", '"2.5"', '"1e2"', '"NaN"', "true", '"false"', '"TRUE"', '"12\\"345"'),
    *("[]", '["a", null, ""]', '["a", 1]', '[["a"]]', '"[]"', '{"a": 1}'),
]
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[1]",
    '{"rating": 1',
    '{"rating": 1} x',
    "{'rating': 1}",
    "{}{}",
]
COLUMN_NAMES = [
    "id",
    "ID",
    "`id`",
    "fee",
    "Fee",
    "a.b",
    "partition_date",
    "cdc_sync_date",
    None,
]
COLUMN_TYPES = [
    *(
        "int(11)",
        "INT",
        "largeint",
        "decimal(18,5)",
        "boolean",
        "bit(1)",
        "binary",
        "time",
    ),
    *("string", "array<string>", "STRING", "int unsigned", None),
]
ENDPOINTS = ["mysql", "mysql", "mysql", "hdfs", "starrocks", "mongo"]
TABLE_NAMES = ["booking", "booking", "booking_1", "other"]
TEXT_FIELDS = [
    [key or "\\N" for key in KEYS] + [""],
    ["a3f", "A3F", "", "\\N", "unknown"],
    ["name", " x ", 'a"b', "", "\\N", "a\nb"],
    ["1", "-0", "007", "", "\\N"] * 4
    + ["x", "1.5", " 1", "+1", "1\n", "2147483648", "１"],
    ["1.5", "-0.000001", "9" * 32, ""] * 4 + ["1e5", ".5", "1.", "1.1234567", "0" * 33],
    ["2024-02-29", "0001-01-01", ""] * 5
    + ["2023-02-29", "0000-00-00", "2024-1-1", "2024"],
    ["2023-03-12 02:30:00", "2024-01-31 23:59:59.5", "\\N"] * 5
    + [
        "2024-01-31 24:00:00",
        "2024-01-31T00:00:00",
        "2024-01-31 00:00:60",
        "2024-01-31",
    ],
    ["extra"],
]
LOG_FOLDERS = [
    "20231201/update",
    "20231201/all",
    "20231299/update",
    "2023-12-01/Update",
]
LOG_LINES = [
    *(
        "读出记录总数 : 12",
        "读出记录总数　:\xa03",
        "读出记录总数:" + "9" * 20,
        "读出记录总数:x",
    ),
    *(
        "读写失败总数 : 0",
        "读写失败总数:2",
        "4 rows",
        "您尝试读取的 文件目录为空",
        "读取数据为空",
    ),
    *(
        "1 ERROR code 17 ERROR 5",
        "2 ERROR code 3 ERROR 55",
        " ERROR ",
        "x ERROR a\rb\r",
        "ERROR y",
    ),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    """Write the edge-case tables as Parquet and return the output directory."""
    return _write_tables(output_dir, _EdgeCaseRowGenerator(seed).tables())


def write_empty_tables(output_dir: Path) -> str:
    """Write empty tables as Parquet and return the output directory."""
    return _write_tables(output_dir, {name: [] for name in SCHEMAS})


def _write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        schema = to_arrow_schema(as_schema(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _EdgeCaseRowGenerator:
    """Generates rows for each table by sampling from the value pools above."""

    def __init__(self, seed: int) -> None:
        self._random = Random(seed)

    def tables(self) -> dict[str, list[dict]]:
        changes = [self._change(n // 2) for n in range(500)]
        bookings = [self._booking() for _ in range(700)]
        return {
            "branch_changes": self._with_copies(
                _deduplicate(changes, "partition_date", "unq_id")
            ),
            "branch_serving": [
                self._record() | {"md5_id": key}
                for key in ["", "k", "local", *KEYS[-12:]]
            ],
            "branch_text": [self._text_line(n) for n in range(200)],
            "booking_shards": _deduplicate(bookings, "db_name", "table_name", "id"),
            "firm_documents": self._with_copies([self._document() for _ in range(200)]),
            "sync_projects": [self._project(n) for n in range(12)],
            "sync_tasks": [self._task(n) for n in range(120)],
            "table_schemas": self._snapshots(),
            "run_events": self._with_copies([self._event(n) for n in range(1500)]),
            "load_logs": [self._log(n) for n in range(120)],
            "export_subscriptions": [self._subscription(n) for n in range(36)],
            "file_deliveries": [self._delivery(n) for n in range(150)],
            "profile_documents": self._with_copies(
                [self._profile(n) for n in range(60)]
            ),
            "task_settings": [self._settings(n) for n in range(110)],
        }

    def _draw(self, **pools: list | range) -> dict:
        return {name: self._random.choice(pool) for name, pool in pools.items()}

    def _some(self, pool: list, max_size: int) -> list:
        return self._random.choices(pool, k=self._random.randint(0, max_size))

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows_with_duplicates = rows + self._random.choices(rows, k=len(rows) // 5)
        return self._random.sample(rows_with_duplicates, len(rows_with_duplicates))

    def _record(self) -> dict:
        return self._draw(
            md5_id=KEYS,
            firm_eid=FIRMS,
            br_name=[*TEXTS, "😀" * 255, "x" * 256],
            province=[None, "Velmora", "Velmora", "velmora", "Velmora "],
            ope_status=[None, 1],
            reg_cap=[text and Decimal(text) for text in CAPITALS],
            est_date=DATES,
            ope_scope=[*TEXTS * 5, "岚" * 21_845, "岚" * 21_846],
            is_delete=[None, 0, 0, 1, 2],
            local_row_update_time=TIMES[-12:],
        )

    def _change(self, change_id: int) -> dict:
        cdc_metadata = self._draw(
            unq_id=[change_id], cdc_sync_date=TIMES, partition_date=LABELS
        )
        return self._record() | cdc_metadata

    def _text_line(self, line_id: int) -> dict:
        num_fields = self._random.choice([0, 1, 4, 7, 7, 7, 7, 8])
        line = "\x01".join(
            self._random.choice(pool) for pool in TEXT_FIELDS[:num_fields]
        )
        return self._draw(line_id=[line_id], partition_date=LABELS, line_text=[line])

    def _booking(self) -> dict:
        database, table = self._random.choice(SHARDS)
        start_ms = 1_706_630_400_000
        end_ms = 1_706_716_800_000
        return {"db_name": database, "table_name": table} | self._draw(
            id=[*range(-12, 12), *range(100, 30_000, 100)],
            hotel_id=[None, -5, 1, 1, 2**40],
            order_status=[None, "", "paid", "paid ", "PAID"],
            amount=[
                None,
                *map(Decimal, ["0", "-0.5", "0.00001", "9999999999999.99999"]),
            ],
            nights=[None, 1],
            points=[None, 0, 2**31 - 1, 2**31, -(2**31), -(2**31) - 1],
            is_paid=[None, True, False],
            room_no=[None, "", "12", "-012", " 12", "12\n", "+1", "1.0", "2147483648"],
            stay_date=DATES,
            remark=TEXTS,
            create_time=TIMES,
            update_time=TIMES,
            update_ms=[
                None,
                0,
                -1,
                start_ms - 1,
                start_ms,
                end_ms + 999,
                end_ms + 1000,
            ],
        )

    def _document(self) -> dict:
        names = sorted(
            set(self._some(["employees", "rating", "listed", "permits", "Rating"], 8))
        )
        fields = ", ".join(
            f'"{name}": {self._random.choice(JSON_VALUES)}' for name in names
        )
        geo = [None, {"lat": None, "lon": None}, {"lat": "1.5", "lon": None}]
        shareholder = self._draw(sha_name=TEXTS, shares=[None, 2**60])
        return self._draw(
            firm_eid=FIRMS[:8],
            object_id=[{"oid": None}, {"oid": f"{self._random.getrandbits(40):x}"}],
            firm_name=TEXTS,
            address=[None, self._draw(province=TEXTS, city=[None, "c"], geo=geo)],
            tags=[None, self._some(TEXTS, 3)],
            holders=[None, self._some([None, shareholder], 2)],
            payload=[
                *MALFORMED_JSON,
                '{"rare": null, "": 1.5}',
                *[f" {{{fields}}}\n"] * 30,
            ],
            update_time=TIMES,
        )

    def _profile(self, profile_id: int) -> dict:
        source_metadata = self._draw(
            id=[profile_id],
            db_name=["inn"],
            table_name=["other", "Other"],
            create_time=TIMES,
        )
        return self._document() | source_metadata

    def _settings(self, task_id: int) -> dict:
        columns = [
            ("id", "bigint"),
            ("update_time", "timestamp_ntz"),
            ("remark", "string"),
        ]
        return self._draw(
            task_id=[task_id],
            is_delete=[None, False, True],
            key_columns=[None, [], ["id"]],
            source_columns=[None, columns],
            target_columns=[
                None,
                [],
                [("room_no", "int")],
                [("id", "no such type")],
                *[columns] * 4,
            ],
        )

    def _project(self, project_id: int) -> dict:
        return self._draw(
            project_id=[project_id],
            project_name=["stay_ods", "stay_ods", "Stay_ODS", "stay_ods "],
            tenant_name=[None, "lodging"],
            is_active=[True, True, True, False],
        )

    def _task(self, task_id: int) -> dict:
        return self._draw(
            task_id=[task_id],
            project_id=range(2, 13),
            task_name=[
                "Nightly Booking",
                "booKing",
                "booking 202401",
                ' a,"b"\r\n\\\rc\n ',
            ],
            is_active=[True, True, True, False],
            created_at=EVENT_TIMES,
            source_type=[*ENDPOINTS, None],
            source_db=["inn", "inn", "stay"],
            source_table=TABLE_NAMES,
            target_type=[*ENDPOINTS, None],
            target_db=["inn", "stay", "new"],
            target_table=TABLE_NAMES,
            tb_first=[None, None, -1, 0, 1, 3],
            tb_last=[None, 1, 2, 16],
            update_column=[
                None,
                "",
                "create_time",
                "update_time",
                "UPDATE_TIME",
                "update_ms",
            ],
            exclude_columns=[None, self._some(COLUMN_NAMES, 2)],
            rename_columns=[
                None,
                "{",
                "[]",
                '{"id": "fee", "fee": "`ID`"}',
                '{"a.b": "Fee"}',
            ],
            partition_column=[None, "partition_date", "PARTITION_DATE"],
            sync_time_column=[None, "", "cdc_sync_date"],
            upstream_task_id=[None] * 4
            + [task_id - 1] * 8
            + [task_id, task_id + 2, 999],
        )

    def _snapshots(self) -> list[dict]:
        def make_snapshot(schema_id: int) -> dict:
            columns = [
                self._draw(name=COLUMN_NAMES, type=COLUMN_TYPES) for _ in range(6)
            ]
            return self._draw(
                schema_id=[schema_id],
                endpoint_type=ENDPOINTS,
                db_name=["inn", "stay"],
                table_name=[*TABLE_NAMES, "booking_0", "booking_2"],
                meta_data=[
                    None,
                    "[]",
                    "[{",
                    '{"name": "id"}',
                    *[json.dumps(columns)] * 12,
                ],
                update_time=EVENT_TIMES,
            )

        return _deduplicate(
            list(map(make_snapshot, range(90))),
            "endpoint_type",
            "db_name",
            "table_name",
        )

    def _event(self, event_id: int) -> dict:
        return self._draw(
            event_id=[event_id],
            task_id=[*range(120), *[3] * 40, 999],
            partition_date=[None, *LABELS],
            execute_way=[*["update"] * 5, "all", "other", "retry", "UPDATE"],
            executed_state=[
                *["success", "fail"] * 3,
                "process",
                "bak",
                "stop",
                "Success",
            ],
            numrows=[None, 0, 10, 5000],
            window_start=TIMES,
            window_end=TIMES,
            started_at=[None, *EVENT_TIMES],
            finished_at=[None, *EVENT_TIMES],
            remark=TEXTS,
            event_time=EVENT_TIMES,
        )

    def _log(self, index: int) -> dict:
        lines = self._some(LOG_LINES, 5)
        return self._draw(
            log_path=[
                f"logs/{LOG_FOLDERS[index // 30]}/{index % 30 // 2}{'_retry' * (index % 2)}.log"
            ],
            task_id=range(5),
            engine_name=["copy", "spark", "Spark"],
            exit_code=[None, 0, 1],
            log_text=[None, *("\n".join(lines), "\r\n".join(lines)) * 4],
        )

    def _subscription(self, subscription_id: int) -> dict:
        return self._draw(
            subscription_id=[subscription_id],
            customer_id=[None, *[1, 2, 3] * 3],
            db_name=[None, *["dwd"] * 9],
            table_name=["branch_changes"],
            full_partition=[None, "19990101", *LABELS],
            start_partition_date=[None, "20240131", "20240207"],
            is_full_syncing=[None, "0", "1", "1"],
            is_increment_syncing=[None, "0", "1", "1"],
            sync_config=[None, *["append", "upsert", "truncate"] * 3],
            row_filter=[
                None,
                "",
                *["province='Velmora'"] * 3,
                "province=",
                "no_such=1",
                "br_name",
            ],
            is_valid=[False, *[True] * 9],
        )

    def _delivery(self, delivery_id: int) -> dict:
        return self._draw(
            delivery_id=[delivery_id],
            export_id=range(6),
            customer_id=range(1, 5),
            db_name=["dwd"],
            table_name=["branch_changes", "other"],
            partition_date=["20240101", "20240207"],
            row_num=[0, 0, 0, 0, 3, 800],
            file_id=[None, 1],
            file_url=["a", "b"],
            exec_status=[*DELIVERY_STATUSES, *["exec_success"] * 5, "EXEC_FAIL"],
            exec_rows=[None, -1, 1, 2**40],
            is_valid=[True, True, True, False],
            create_time=TIMES,
        )


def _deduplicate(rows: list[dict], *keys: str) -> list[dict]:
    return list({tuple(row[key] for key in keys): row for row in rows}.values())
