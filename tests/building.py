"""Helpers for building small test extracts. All ids, names and texts are synthetic."""

import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from marketloom.sources import schemas

DATASETS = {
    dataset.name.removeprefix("shop_"): dataset
    for dataset in (
        *schemas.EXTRACT_DATASETS,
        schemas.ORDER_UPDATES,
        schemas.ORDER_FILES,
    )
}
ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,2)": pa.decimal128(18, 2),
}
ORDER_HEADER = ",".join(schemas.ORDERS.types)

# Synthetic strings that cover parsing and encoding edge cases.
EDGE_CASE_STRINGS = [
    "",
    " ",
    " padded ",
    "NA",
    "null",
    "007",
    'say "hi", twice',
    '"',
    "back\\slash\\",
    "tab\tbed",
    "two\nlines",
    "two\r\nlines\r\n",
    "lone\rreturn",
    "#hash",
    "São Çá 📦",
    "long " * 3000,
]


def parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp."""
    return datetime.fromisoformat(text)


def write_extract(directory: Path | str, **tables: Sequence) -> str:
    """Write all datasets to a directory and return its path. Omitted datasets are written empty."""
    append_tables(
        directory, **{name: tables.get(name, []) for name in {*DATASETS, *tables}}
    )
    return str(directory)


def append_tables(directory: Path | str, **tables: Sequence) -> None:
    """Append one Parquet file to each named dataset.

    A row is a dict or a tuple of the leading columns. Timestamps and decimals may be strings.
    """
    for name, rows in tables.items():
        column_types = DATASETS[name].types
        records = [
            row if isinstance(row, dict) else dict(zip(column_types, row))
            for row in rows
        ]
        columns = {
            column: pa.array(
                [_coerce_value(row.get(column), dtype) for row in records],
                ARROW_TYPES[dtype],
            )
            for column, dtype in column_types.items()
        }
        path = Path(directory) / f"shop_{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.table(columns), path / f"part-{len(list(path.iterdir()))}.parquet"
        )


def write_order_files(directory: Path, lines: Sequence[tuple]) -> None:
    """Append rows from ``make_file_rows`` to text files in the order files directory."""
    path = directory / "shop_order_files.csv"
    path.mkdir(parents=True, exist_ok=True)
    for file_name, _, text in sorted(lines):
        with (path / file_name).open("a", encoding="utf-8") as stream:
            stream.write(f"{text}\n")


def make_file_rows(file_name: str, *lines: str) -> list[tuple]:
    """Build ``(file_name, line_no, text)`` rows for one raw order file."""
    return [(file_name, line_no, text) for line_no, text in enumerate(lines, start=1)]


def update(
    update_id: int, changed_at: str | None, action: str | None, *order_values: object
) -> tuple:
    """Build a change feed row from its metadata and the values of the leading order columns."""
    return (update_id, "2024-09-01", changed_at, action, *order_values)


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate random rows from small value pools to produce duplicate keys, ties and a hot key."""
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_key(prefix, cardinality):
        return choice_or_null(
            f"{prefix}{0 if rng.random() < 0.2 else rng.randrange(cardinality)}"
        )

    def random_timestamp(start=None):
        base_dates = [
            "2023-03-15",
            "2023-09-03",
            "2023-12-31",
            "2024-01-01",
            "2024-02-29",
            "2024-06-02",
        ]
        step = rng.choice([timedelta(minutes=30), timedelta(days=1), timedelta(days=7)])
        jitter = timedelta(microseconds=rng.choice([0, 0, 0, 1, -1]))
        return choice_or_null(
            (start or parse_timestamp(rng.choice(base_dates)))
            + step * rng.randint(-1, 4)
            + jitter
        )

    def random_amount():
        return choice_or_null(
            "0.00", "0.01", "10.00", "10.00", "-10.00", "19.95", "1234.50"
        )

    def random_address():
        return (
            choice_or_null("01234", "1234", "55555", "77777", "123456", "", "90000"),
            choice_or_null("São Çá", "SÃO ÇÁ", " sao ca ", 'Vila, "Nova"', "NA", ""),
            choice_or_null("AA", "aa", "AA ", "BB", "CC"),
        )

    def make_order():
        purchased_at = random_timestamp()
        status = choice_or_null(
            "delivered", " DELIVERED ", "shipped", "cancelled", "NULL"
        )
        return (
            random_key("o", 70),
            random_key("c", 25),
            status,
            purchased_at,
            *[random_timestamp(purchased_at) for _ in range(4)],
        )

    def make_item():
        return (
            random_key("o", 80),
            random_int(),
            random_key("p", 30),
            random_key("s", 14),
            random_timestamp(),
            random_amount(),
            random_amount(),
        )

    def make_payment():
        return (
            random_key("o", 80),
            random_int(),
            choice_or_null("card", "Card", "", "NA"),
            random_int(),
            random_amount(),
        )

    def make_update(update_id):
        changed_at = random_timestamp(parse_timestamp("2024-03-01"))
        action = choice_or_null("upsert", "upsert", "upsert", "delete", "UPSERT")
        return (
            update_id,
            random_timestamp(changed_at) or parse_timestamp("2023-09-03"),
            changed_at,
            action,
            *make_order(),
        )

    def random_coordinate():
        return choice_or_null(
            0.0, -0.0, -23.5, -23.25, -24.0, 10.5, 95.0, float("nan"), float("inf")
        )

    def generate_with_duplicates(count, make_row):
        rows = [make_row(index) for index in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    def random_int():
        return choice_or_null(0, 1, 2, 3, 5, 10)

    def random_text():
        return choice_or_null(*EDGE_CASE_STRINGS)

    def random_category():
        return choice_or_null("casa", "casa", "CASA", "jardim", "livros", "outros")

    return {
        "orders": generate_with_duplicates(120, lambda _: make_order()),
        "order_items": generate_with_duplicates(240, lambda _: make_item()),
        "payments": generate_with_duplicates(120, lambda _: make_payment()),
        "reviews": generate_with_duplicates(
            100,
            lambda _: (
                random_key("r", 90),
                random_key("o", 80),
                random_int(),
                random_text(),
                random_text(),
                random_timestamp(),
                random_timestamp(),
            ),
        ),
        "customers": generate_with_duplicates(
            32, lambda _: (random_key("c", 28), random_key("c", 40), *random_address())
        ),
        "sellers": generate_with_duplicates(
            20, lambda _: (random_key("s", 13), *random_address())
        ),
        "products": generate_with_duplicates(
            40,
            lambda _: (
                random_key("p", 28),
                random_category(),
                *[random_int() for _ in range(5)],
            ),
        ),
        "categories": [
            ("casa", "home"),
            ("casa", "house"),
            ("jardim", "garden"),
            ("jardim", "garden"),
            ("livros", None),
            (None, "unsorted"),
        ],
        "geolocation": generate_with_duplicates(
            160,
            lambda _: (
                random_address()[0],
                random_coordinate(),
                random_coordinate(),
                *random_address()[1:],
            ),
        ),
        "order_updates": generate_with_duplicates(120, make_update),
        "order_files": _make_edge_case_files(),
    }


def _make_edge_case_files() -> list[tuple]:
    # Synthetic, deliberately malformed order files.
    timestamps = "2024-07-02 14:23:56,2024-07-03,NA,2024-02-30 00:00:00,02/07/2024"
    return [
        *make_file_rows(
            "plain.csv",
            ORDER_HEADER,
            f"o1,007,shipped,{timestamps}",
            f"o1,007,shipped,{timestamps}",
            f'" o2 ","null","say ""hi"", twice",{timestamps}',
            ",,,,,,,",
            "",
            ORDER_HEADER,
            "o3,c3",
            f'o4,c"4,shipped,{timestamps}',
            f'"o5"x,c5,shipped,{timestamps}',
        ),
        *make_file_rows(
            "other.csv",
            'note,"order_id",order_id,note,,order_approved_at',
            "a,first,second,b,c,2023-09-03 00:30:00",
            "a,o6,,b,c,2024-07-02 24:00:00",
            "a,o7,,b,c, 2024-07-02",
        ),
        *make_file_rows("broken.csv", 'order_id,"customer_id', "o8,c8", ""),
        ("header_only.csv", 5, "order_id"),
    ]


def _coerce_value(value: object, dtype: str) -> object:
    if isinstance(value, str) and dtype == "timestamp_ntz":
        return parse_timestamp(value)
    if value is not None and dtype.startswith("decimal"):
        return Decimal(value)
    return value
