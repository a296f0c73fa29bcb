"""Small source tables for the tests. All IDs, amounts and text are synthetic."""

import itertools
import math
import os
import random
import time
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cardmill.sources.schemas import MONEY_TYPE, NUMERIC_INPUTS, SCHEMAS

Rows = Sequence[Mapping]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
    MONEY_TYPE: pa.decimal128(18, 2),
}


def utc(*fields: int) -> datetime:
    return datetime(*fields, tzinfo=timezone.utc)


# Default values for columns that a test does not set. Unlisted columns default to null.
_COLUMN_DEFAULTS = {
    "customer_id": 1,
    "card_no": 10,
    "period_no": "202406",
    "date_of_data": "202406",
    "ref_no": 100,
    "sales_date": 20240615,
    "sale_time": 120000,
    "send_status": 1,
    "reverse_adj": "0",
    "online_flag": "N",
    "loaded_at": utc(2024, 6, 16),
    "expire_date": "20291231",
    "last_incre_limit_date": "0",
    "last_reduce_limit_date": "0",
    "log_type": "INCREASE_LIMIT",
    "limit_amount_from": 1000,
    "card_type": "YC",
    "consent_a": 1,
    "consent_b": 1,
    "model_name": "first",
    "scored_at": utc(2024, 7, 2),
}


def make_arrow_table(table: str, rows: Rows) -> pa.Table:
    """Build an Arrow table with the declared schema from partial rows, filling omitted columns with defaults."""
    converters = {
        MONEY_TYPE: lambda value: Decimal(str(value)),
        "int": int,
        "string": str,
    }
    columns = {}
    for column, dtype in SCHEMAS[table].items():
        values = [row.get(column, _COLUMN_DEFAULTS.get(column)) for row in rows]
        typed = [
            (
                value
                if value is None or dtype not in converters
                else converters[dtype](value)
            )
            for value in values
        ]
        columns[column] = pa.array(typed, _ARROW_TYPES[dtype])
    return pa.table(columns)


def make_df(spark: SparkSession, table: str, *rows: Mapping) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows))


def write_tables(data_dir: Path, **tables: Rows) -> str:
    """Write the given tables to a data directory as Parquet. Any other missing tables are created empty."""
    data_dir.mkdir(exist_ok=True)
    for table in SCHEMAS:
        path = data_dir / f"{table}.parquet"
        if table in tables or not path.exists():
            pq.write_table(make_arrow_table(table, tables.get(table, [])), path)
    return str(data_dir)


def append_data_file(
    data_dir: Path, table: str, rows: Rows | pa.Table, days_old: int = 0
) -> None:
    """Add a Parquet file to a table directory. `days_old` backdates its mtime to simulate a late-arriving file."""
    table_dir = data_dir / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"part {len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows), path
    )
    mtime = time.time() - timedelta(days_old).total_seconds()
    os.utime(path, (mtime, mtime))


def generate_messy_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate low-cardinality issuer tables where ties, duplicates, gaps, nulls and invalid values often coincide."""
    rng = random.Random(seed)
    months = [
        f"{year}{month:02d}"
        for year in (2023, 2024)
        for month in (1, 2, 3, 5, 6, 7, 12)
    ]
    days = [
        f"{month}{day}" for month in months for day in ("01", "08", "10", "11", "28")
    ]
    dates = [
        *days,
        "20240229",
        "20230229",
        "20231301",
        "20230100",
        "99999999",
        "0",
        None,
    ]
    text_dates = [
        *dates,
        "",
        "2024011",
        " 20240101",
        "2024-1-1",
        "２０２４０１０１",
        "20240101\n",
    ]
    periods = [
        *months,
        *months,
        "202313",
        "202300",
        "0",
        "",
        "202301\n",
        "+20231",
        None,
    ]
    customers = [1, 1, 1, 1, 1, 2, 3, 4, 5, 6, 7, 0, -8, None]
    cards = [10, 10, 10, 10, 10, 11, 12, 13, 14, 15, 0, -16, None]
    amounts = [
        100,
        100,
        -100,
        -100,
        40,
        -40,
        60,
        0.1,
        0.2,
        -0.3,
        0,
        2500.55,
        987654321.99,
        None,
    ]
    limits = [0, 100, 100, 200, 5000, 8000.5, -50, None]
    times = ["000000", "120000", "120000", "235959", "240000", "006000", None]
    timestamps = [
        utc(2024, 6, 30, 23, 59, 59),
        utc(2024, 7, 1),
        utc(2023, 12, 31, 20),
        utc(2025, 1, 5),
    ]

    def generate_rows(n_rows: int, **choices: Sequence) -> list[dict]:
        """Generate random rows from the per-column choices. About half are near-duplicates of another row."""
        rows: list[dict] = []
        while len(rows) < n_rows:
            base_row = rng.choice(rows[-20:]) if rows and rng.random() < 0.5 else {}
            columns_to_sample = (
                rng.sample(list(choices), rng.randint(0, 2)) if base_row else choices
            )
            rows.append(
                base_row
                | {column: rng.choice(choices[column]) for column in columns_to_sample}
            )
        return rows

    def generate_keyed_rows(
        customer_ids: Sequence[int], month_labels: Sequence[str], **choices: Sequence
    ) -> list[dict]:
        keys = [
            key
            for key in itertools.product(customer_ids, month_labels)
            if rng.random() < 0.85
        ]
        return [
            {"customer_id": customer, "date_of_data": month}
            | {column: rng.choice(values) for column, values in choices.items()}
            for customer, month in keys
        ]

    transactions = generate_rows(
        1200,
        customer_id=customers,
        card_no=[*cards, 99],
        period_no=[202406, 202406, 202407, 202413, 0, None],
        ref_no=[1, 2, 3, None],
        sales_date=[*dates, -20240101, 2024011],
        sale_time=[*times, -1],
        amount=amounts,
        send_status=[1, 1, 1, 1, 1, 1, 0, None],
        delete_flag=["0", "1", None],
        reverse_adj=["0", "0", "0", "3", "3 ", None],
        sub_prod_type=["JP", "CD", "CH", "XX", "cd", None],
        merchant_code=[
            "5812",
            "4511",
            "45",
            "3299",
            "3500",
            "8000",
            "5311",
            " 5812",
            "５８１２",
            "",
            None,
        ],
        online_flag=["Y", "Y", "N", "y", None],
        loaded_at=timestamps,
    )
    for purchase in rng.sample([row for row in transactions if row["amount"]], 200):
        transactions.append(
            purchase
            | {
                "amount": -purchase["amount"],
                "reverse_adj": "3",
                "loaded_at": timestamps[1],
            }
        )
    rng.shuffle(transactions)
    attribute_choices = {
        "card_type": ["YC"] * 12 + ["CR", "yc", None],
        "consent_a": [1] * 9 + [0, None],
        "consent_b": [1] * 9 + [2, None],
        "is_increase": [0, 0, 0, 1, 1, 1, 1, 2, None],
        "education": [1, 4, 4, 6, 99, -1, None],
    }
    numeric_values = [
        0.0,
        0.0,
        -0.0,
        1.0,
        2.5,
        -3.0,
        7.0,
        0.1,
        1e6,
        math.nan,
        math.inf,
        -math.inf,
        None,
    ]
    input_choices = dict.fromkeys(NUMERIC_INPUTS, numeric_values) | {
        "limit_cr": [0.1],
        "days_from_last_salary_update": [None, math.nan],
        "total_current_point": [0.0] * 20 + [500.0],
    }
    month_labels = [
        "202312",
        "202401",
        "202402",
        "202406",
        "202407",
        "202409",
        "202412",
        "2024013",
        "202413",
        "",
    ]
    return {
        "card_transactions": transactions,
        "cards": generate_rows(
            50,
            customer_id=[*customers, 20, 21, 22],
            card_no=[*cards, 30, 31],
            business_code=["Z01", "A01", "z01", " Z01", None],
            expire_date=[
                "20291231",
                "20291231",
                "20230601",
                "20230531",
                "0",
                "never",
                None,
            ],
            limit_cash=limits,
            limit_shop=limits,
            last_incre_limit_date=["0"] * 40 + text_dates,
            last_reduce_limit_date=["0"] * 150 + text_dates,
        ),
        "card_snapshots": generate_rows(
            700,
            period_no=periods,
            customer_id=customers,
            card_no=cards,
            available_cr_limit=amounts,
            limit_cr=limits,
        ),
        "payments": generate_rows(
            600,
            customer_id=customers,
            id_payment_seq_no=[1, 2, 3, None],
            payment_date=[*dates, *["20230208", "20230210", "20230128"] * 12],
            input_date=[20240101, None],
            input_time=times,
            payment_amount=amounts,
            payment_type=["1", "4", "4", "04", "4 ", None],
            pending_flag=["0", "1"],
            counter_no=["0001", None],
        ),
        "payment_status": generate_rows(
            400,
            customer_id=customers,
            period_no=periods,
            pay_history_all=[
                "AAM",
                "MA",
                "BX0",
                "XB",
                "1A",
                "21A",
                "9",
                "0A",
                "aA",
                " A",
                "😀M1",
                "Ł1",
                "",
                None,
            ],
        ),
        "limit_changes": generate_rows(
            150,
            customer_id=[*customers[:8], None],
            card_no=[*cards[:8], None],
            input_date=text_dates[12:],
            log_type=["INCREASE_LIMIT", "Temp_Increase", "CHG_LIMIT", "", None],
            limit_amount_from=limits,
            limit_amount_to=limits,
            remark1=["", 'a "quoted"\nline', None],
        ),
        "promo_responses": generate_rows(
            400,
            customer_id=customers,
            agreement_no=[1, None],
            keyword=["SPRING", "spring", "", None],
            sent_date=dates,
            sent_time=[*times, "1200", "12:00:"],
            channel=["W", "w", "M", "c", "S", " W", "Ｍ", "", None],
        ),
        "customer_attributes": generate_keyed_rows(
            range(-8, 12),
            month_labels,
            **attribute_choices,
            total_current_point=[0, 70, None],
            last_salary_update=text_dates,
        ),
        "model_inputs": generate_keyed_rows(
            range(40), month_labels, **attribute_choices, **input_choices
        ),
        "score_history": [
            *generate_rows(
                600,
                customer_id=range(14),
                date_of_data=["202401", "202406", "202412", "a/b=c%", ""],
                model_name=["first", "first", "first", "Second one", "007", ""],
                score=[
                    0.0,
                    0.05,
                    0.15,
                    0.35,
                    0.5,
                    0.55,
                    0.7,
                    0.95,
                    1.0,
                    math.nan,
                    math.inf,
                    None,
                ],
                is_increase=attribute_choices["is_increase"],
                sample_weight=[1.0, 0.5, 2.25, 0.0, -1.0, math.nan, math.inf, None],
                scored_at=timestamps,
            ),
            {"model_name": "one class", "score": 0.4, "is_increase": 0},
            {"model_name": "backwards", "score": 0.2, "is_increase": 1},
            {"model_name": "backwards", "score": 0.8, "is_increase": 0},
        ],
    }
