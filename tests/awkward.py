"""Small source tables that are as awkward as their types allow. All of it is made up for the tests.

Ids come from tiny domains with one hot value, times tie and fall on the cutoffs and on a change to
summer time, anything optional is often null, and the delivered files are deliberately corrupted.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.layout import SOURCES, STEPS
from tillhouse.periods import LAST_HALF_YEAR, LAST_MONTH, LAST_QUARTER
from tillhouse.sources.feeds import TABLE_NAMES, schema_of

_NAMES = [
    "Ana",
    " ana\t",
    "ANA  lee",
    "Anna",
    "An",
    "Ána",
    "o'VREM-tal",
    "李",
    "A😀a",
    "",
    "x" * 300,
]
_TEXTS = [
    "a",
    "A",
    "a ",
    "\ta",
    'say "hi", ok',
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "NA",
    "",
]
_AMOUNT_STRINGS = [
    "0.00",
    "-50.00",
    "0.01",
    "99.99",
    "100.00",
    "250.00",
    "500.00",
    "-999.99",
    "1000.00",
]
_NUMBER_STRINGS = (
    "4.5| 7 |+.5|5.|-2.675|0.005|4.5e+01|1E3|1e-30|1e400|$4.50|4,50"
    "|tbd|inf|-INF|.|1e|0x10|1d|١٢|true"
    "|999999999999999999|9999999999999999.99|9999999999999999.995|\t3"
).split("|")
_DATE_STRINGS = (
    "2025-01-31| 2025-01-31 |2025-01-31T23:59:59.123456|2024-03-10 02:30:00|2025-02-30|31/01/2025"
    "|2025-01-31 24:00:00|2025-01-31 10:00|2025-01-31 10:00:00Z|2025-1-3"
    "|2025-01-31 10:00:00.1234567"
).split("|")
_ERROR_MESSAGES = [
    "key ORD17 given twice",
    "key ORD204 given twice\n  in load, frame 3",
    "  worker 3 ran out of memory ",
    "required column absent: email",
    "\nstorage busy",
    "",
]
_EXTRA_COLUMNS = (
    "loyalty_points",
    "a.b",
    "x`y",
    "gift, wrap",
    "batch_id",
    "quantity",
    "",
)
_DRIFTED_COLUMN_NAMES = {
    "customer_id": "cust_no",
    "product_id": " SKU",
    "order_id": "order_no",
    "total_amount": "amount",
    "quantity": "amount",
    "email": "field_3",
}
_BOUNDARY_TIMESTAMPS = (
    LAST_HALF_YEAR,
    LAST_QUARTER,
    LAST_MONTH,
    datetime(2024, 3, 10, 2, 30),
)


class _EdgeCaseGenerator(random.Random):
    def maybe(self, value):
        return None if self.random() < 0.1 else value

    def pick(self, values: Sequence):
        return self.maybe(self.choice(values))

    def id(self, prefix: str, count: int) -> str | None:
        number = 1 if self.random() < 0.3 else self.randint(1, count)
        valid_id = f"{prefix}{number}"
        return self.pick(
            [valid_id] * 16 + [valid_id.lower(), f" {valid_id}", "", "null"]
        )

    def order_id(self, hot_key_fraction: float) -> str | None:
        return (
            "O1"
            if self.random() < hot_key_fraction
            else self.id(f"O{self.randint(2, 25)}-", 5)
        )

    def time(self) -> datetime:
        if self.random() < 0.3:
            offset = self.choice(
                [timedelta(0), timedelta(microseconds=1), timedelta(hours=168)]
            )
            return self.choice(_BOUNDARY_TIMESTAMPS) + offset * self.choice([-1, 1])
        return datetime(2023, 9, 1) + timedelta(hours=12 * self.randint(0, 970))

    def money(self) -> Decimal | None:
        return self.maybe(Decimal(self.choice(_AMOUNT_STRINGS)))

    def customer(self) -> dict:
        return {
            "customer_id": self.id("C", 60),
            "first_name": self.pick(_NAMES[:3]),
            "last_name": self.pick(_NAMES),
            "email": self.pick([self.id("Mail@", 40), " Unknown@till.example", " "]),
            "phone": self.pick(
                [f"({self.randint(1, 20)}) 5", f"{self.randint(1, 20)}-5", "none"]
            ),
            "city": self.pick(["Reno", "re no", "Tulsa"]),
            "state": self.pick(["NV", "nv"]),
            "segment": self.pick(_TEXTS),
        }

    def product(self) -> dict:
        text_columns = ("product_name", "sub_category", "brand", "status")
        return {
            "product_id": self.id("P", 30),
            "category": self.pick(_TEXTS[:3]),
            "unit_price": self.money(),
            **{name: self.pick(_TEXTS) for name in text_columns},
        }

    def order(self) -> dict:
        return {
            "order_id": self.order_id(0.05),
            "customer_id": self.id("C", 70),
            "order_date": self.maybe(self.time()),
            "status": self.pick(_TEXTS[:2]),
            "total_amount": self.money(),
        }

    def line(self) -> dict:
        return {
            "order_id": self.order_id(0.1),
            "product_id": self.id("P", self.choice([4, 33])),
            "quantity": self.pick([-1, 0, 1, 3]),
            "line_total": self.money(),
        }

    def payment(self) -> dict:
        return {
            "order_id": self.order_id(0.05),
            "payment_method": self.pick(["Card", " card ", "Cash", " ", "unknown"]),
            "payment_amount": self.money(),
        }

    def rows(self, make_row, count: int, sequence_column: str = "row_no") -> list[dict]:
        """Generate rows, some duplicated, with unique sequence numbers unrelated to time order."""
        rows = [make_row() for _ in range(count)]
        rows += self.sample(rows, count // 5)
        positions = self.sample(range(-5, len(rows) * 3), len(rows))
        timestamps = (
            {"arrived_at": self.time(), "modified_at": self.maybe(self.time())}
            for _ in rows
        )
        return [
            row | ts | {sequence_column: pos}
            for row, ts, pos in zip(rows, timestamps, positions)
        ]

    def entry(self, execution_no: int) -> dict:
        step = self.choice([*STEPS, STEPS[2], STEPS[2], ("load_facts", "Curated")])
        start = datetime(2024, 6, 30, 22) + timedelta(minutes=self.randint(0, 240))
        duration_seconds = self.choice(
            [-60, 0, 0.000001, 60, 60, 300, 300.000001, 1800]
        )
        return {
            "execution_id": f"e{execution_no}",
            "batch_id": f"b{self.choice([1, self.randint(1, 30)])}",
            "process_name": step[0],
            "layer": step[1],
            "status": self.choice(
                ["SUCCESS"] * 4 + ["FAILED", "FAILED", "STARTED", "failed"]
            ),
            "start_time": start,
            "end_time": self.maybe(start + timedelta(seconds=duration_seconds)),
            "rows_processed": self.pick([0, 5, 10, 10, 10, 20, 21, 400]),
            "error_message": self.pick(_ERROR_MESSAGES),
        }

    def call(self) -> dict:
        entry = self.entry(
            self.choice([299, self.randint(280, 340), self.randint(280, 340)])
        )
        return entry | {
            "call_type": self.choice(["START", "START", "END", "END", "end"]),
            "called_at": datetime(2025, 1, 1)
            + timedelta(seconds=150 * self.randint(0, 5)),
            "status": self.maybe(entry["status"]),
        }

    def watermark_write(self) -> dict:
        entry = self.entry(0)
        return entry | {
            "last_processed_timestamp": entry["end_time"],
            "last_batch_id": self.maybe(entry["batch_id"]),
        }

    def field(self, text: str) -> str:
        should_quote = "," in text or '"' in text or self.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    def header(self, expected_columns: Sequence[str]) -> list[str]:
        columns = [name for name in expected_columns if self.random() < 0.96]
        extra_columns = [*_EXTRA_COLUMNS, expected_columns[0]]
        columns += self.sample(extra_columns, self.randint(0, 2))
        self.shuffle(columns)
        return columns

    def delivered_line(self, columns: Sequence[str], header_line: str) -> str:
        values = (
            self.payment()
            | self.line()
            | self.order()
            | self.product()
            | self.customer()
        )
        for name, value in values.items():
            if isinstance(value, Decimal | int):
                values[name] = self.choice([str(value), self.choice(_NUMBER_STRINGS)])
        values["order_id"] = self.choice([values["order_id"], self.id("N", 20)])
        values["order_date"] = self.pick(_DATE_STRINGS[: self.choice([4, 4, 20])])
        values |= {
            "loyalty_points": self.pick([" 12", "-3"]),
            "a.b": self.pick(["TRUE ", "false"]),
        }
        raw_fields = (
            values.get(name) or self.choice(["", "N/A", "#N/A N/A"]) for name in columns
        )
        line = ",".join(self.field(" ".join(text.splitlines())) for text in raw_fields)
        malformed_lines = [
            "",
            " ",
            header_line,
            line[:9],
            line + ",x",
            line + '"',
            f'"a"b,{line}',
        ]
        return self.choice([line] * 25 + malformed_lines)

    def drifted(self, file: Mapping) -> str:
        header = file["header_line"]
        for old, new in _DRIFTED_COLUMN_NAMES.items():
            header = header.replace(old, new, self.randint(0, 1))
        return header

    def deliveries(self) -> dict[str, list[dict]]:
        files, lines = [], []
        file_names = [source.file_name for source in SOURCES * 4] + [
            "Orders.csv",
            "my notes%.txt",
        ]
        for file_id, (name, source) in enumerate(zip(file_names, SOURCES * 5)):
            columns = self.header(list(source.columns))
            column_variants = (
                [n, n, f" {n.upper()}", n.replace("customer", "client")]
                for n in columns
            )
            header = ",".join(
                self.field(self.choice(variants)) for variants in column_variants
            )
            header += '"' if file_id == 7 else ""
            num_lines = self.choice([0, 3, 20, 60])
            records = [self.delivered_line(columns, header) for _ in range(num_lines)]
            copies = {
                file_id: records,
                file_id + 100: records[::-1],
                file_id + 200: records + records[:1],
            }
            for copy_id, body in list(copies.items())[: self.choice([1, 1, 1, 3])]:
                arrived_at = datetime(2025, 2, 1) + timedelta(
                    microseconds=self.randint(-1, 1)
                )
                files.append(
                    dict(
                        file_id=copy_id,
                        file_name=name,
                        arrived_at=arrived_at,
                        header_line=header,
                    )
                )
                lines += [{"file_id": copy_id, "line_text": text} for text in body]
        lines.append({"file_id": 999, "line_text": "of,no,file"})
        for line, row_no in zip(lines, self.sample(range(len(lines) * 2), len(lines))):
            line["row_no"] = row_no
        return {"landing_files": files, "landing_lines": lines}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    generator = _EdgeCaseGenerator(seed)
    tables = {
        "src_customers": generator.rows(generator.customer, 120),
        "src_products": generator.rows(generator.product, 60),
        "src_orders": generator.rows(generator.order, 200),
        "src_order_lines": generator.rows(generator.line, 1200),
        "src_payments": generator.rows(generator.payment, 150),
        "customer_updates": generator.rows(generator.customer, 60),
        "product_updates": generator.rows(generator.product, 40),
        "execution_log": [generator.entry(execution_no) for execution_no in range(300)],
        "log_calls": generator.rows(generator.call, 200, "call_no"),
        "watermark_writes": generator.rows(generator.watermark_write, 60, "write_no"),
        **generator.deliveries(),
    }
    drifted_files = [
        file | {"header_line": generator.drifted(file)}
        for file in tables["landing_files"]
    ]
    return tables | {
        "drifted_files": drifted_files,
        "drifted_lines": tables["landing_lines"],
    }


def write_rows(path: Path, table: str, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the source table's schema. Missing columns are null."""
    path.parent.mkdir(exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema_of(table))), path)


def write_tables(folder: Path, tables: Mapping[str, Sequence[Mapping]]) -> str:
    """Write all source tables into a folder. Those that are not given stay empty."""
    for name in TABLE_NAMES:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)
