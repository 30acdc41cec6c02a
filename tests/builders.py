"""Builders for small test input tables. All rows are synthetic, and some are deliberately malformed."""

import csv
import io
import math
import os
import random
from datetime import date, datetime, timedelta, timezone

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cohortforge.operators.points import Points
from cohortforge.sources.tables import table_path

_TEXT = pa.string()
_COLUMNS = {
    "invoices": {
        "row_seq": pa.int64(),
        **dict.fromkeys(
            [
                "invoice_no",
                "customer_id",
                "invoice_date",
                "shopping_mall",
                "product_id_list",
            ],
            _TEXT,
        ),
        "received_at": pa.timestamp("us", "UTC"),
    },
    "shoppers": {
        "customer_id": _TEXT,
        "gender": _TEXT,
        "age": pa.int32(),
        "payment_method": _TEXT,
    },
    "products": {"product_id": _TEXT, "category": _TEXT, "price": pa.float64()},
    "export_lines": {"file_name": _TEXT, "line_no": pa.int64(), "line_text": _TEXT},
    "shopper_vectors": {
        "customer_id": _TEXT,
        "vector": pa.list_(pa.float64()),
        "persona": pa.int32(),
    },
}
MIDYEAR = datetime(2025, 6, 30, tzinfo=timezone.utc)


def write_rows(path, table, rows):
    columns = _COLUMNS[table]
    os.makedirs(os.path.dirname(path), exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        ),
        path,
    )


def write_tables(data_dir, **tables):
    """Write all five tables, leaving unspecified ones empty, and return the directory path."""
    for table in _COLUMNS:
        write_rows(table_path(str(data_dir), table), table, tables.get(table, []))
    return str(data_dir)


def feed(*rows):
    """Build invoice rows from (number, customer, date, mall, products), assigning ``row_seq`` in argument order."""
    return [(row_seq, *row, MIDYEAR) for row_seq, row in enumerate(rows)]


def file_lines(file_name, *lines):
    return [(file_name, line_no, line) for line_no, line in enumerate(lines, start=1)]


def csv_line(values):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values)
    return buffer.getvalue()


def make_edge_case_retail_tables():
    """Build skewed retail tables: one customer, product and invoice number each account for a third of the rows."""
    rng = random.Random(7)
    genders = ["F", "M"] * 8 + ["f", "X.`y'", "", None]
    methods = ["Cash", "Credit Card", "Mobile Payment"] * 5 + [
        "cash",
        "Gift Voucher",
        None,
    ]
    shoppers = [
        (
            f"C{i}",
            genders[i % 20],
            rng.choice([*range(18, 60), 0, None]),
            methods[i % 18],
        )
        for i in range(60)
    ]
    categories = [
        "Electronics",
        "Clothing",
        "Groceries",
        "Books",
        "Toys",
        "Garden",
        " Toys",
        None,
    ]
    prices = [
        0.0,
        -0.0,
        -5.0,
        None,
        math.nan,
        math.inf,
        *[9.5] * 14,
        *(rng.randrange(4000) / 8 for _ in range(20)),
    ]
    products = [
        (f"P{i}", rng.choice(categories), price) for i, price in enumerate(prices)
    ]

    def sample_skewed_key(hot_key, other_keys):
        return hot_key if rng.random() < 1 / 3 else rng.choice(other_keys)

    def make_invoice(row_seq):
        day = date(2025, 6, 28) - timedelta(rng.randrange(420))
        dates = [f"{day:%d/%m/%Y}"] * 12 + [
            f"\u00a0{day.day}/{day.month}/{day.year}\t"
        ] * 4
        dates += [None, "31/02/2025", "31/12/9999", str(day)]
        product_ids = [row[0] for row in products] + [
            "",
            "p7",
            " P8\u3000",
            "P9;P10",
            "'P11'",
        ]
        basket = ",".join(
            sample_skewed_key("P25", product_ids)
            for _ in range(rng.choice([1, 2, 2, 3, 4, 30]))
        )
        return (
            row_seq,
            sample_skewed_key("I0", [f"I{i}" for i in range(1200)] + [None] * 20),
            sample_skewed_key(
                "C1", [row[0] for row in shoppers] + [None, "c2", "C404"]
            ),
            rng.choice(dates),
            rng.choice(["MK", "TKO", "ST", "CYB"] * 4 + ["WEB", "mk", None]),
            rng.choice([basket] * 15 + [f'"{basket}"', None, ""]),
            datetime(day.year, day.month, day.day, tzinfo=timezone.utc)
            + timedelta(hours=rng.randrange(70)),
        )

    invoices = [make_invoice(row_seq) for row_seq in rng.sample(range(-50, 5000), 900)]
    return {"invoices": invoices, "shoppers": shoppers, "products": products}


def make_edge_case_deliveries():
    retail = make_edge_case_retail_tables()
    sales = [
        csv_line([row[5], f"D{row[1]}" if row[0] % 4 else row[1], *row[2:5]])
        for row in retail["invoices"]
    ]
    header = "Product id list,INVOICE_NO, customer id ,Invoice Date,shopping_mall"
    malformed = [
        "",
        "P1",
        "P1,I1,C1,1/1/2025,MK,surplus",
        '"P1,P2',
        '"P1"x,I2',
        'P"1,"I""3",NA,"null",',
        ",,,,",
    ]
    customers = [csv_line(row) for row in retail["shoppers"]]
    customers += [
        "C1,M,33,Cash",
        "C1,M,33,Cash",
        "C2,F,forty,Cash",
        "C3,F, 4.1e1 ,Cash",
        "C70,F,1e999,",
        ",F,30,Cash",
    ]
    products = [csv_line(row) for row in retail["products"]]
    products += ["P25,Toys,3", "P25,Toys,3", "P41,Toys,$4", "P42,Toys,1d"]
    return [
        *file_lines("sales_1.csv", "\ufeff" + header, *sales[:500], *malformed),
        *file_lines("sales_2.csv", header + ',"note, free",invoice_no', *sales[500:])
        * 2,
        *file_lines("sales_3.csv", "invoice_no,customer_id", "I1,C1"),
        *file_lines("sales_4.csv", "", "I1,C1"),
        ("sales_5.csv", 2, "a file without a first line"),
        *file_lines(
            "customers_1.csv", 'Customer id,"Gender",Age,Payment method', *customers
        ),
        *file_lines("products_1.csv", "product_id,category,price", *products),
        *file_lines("salesforce.csv", "a,b,a", "1,2,3"),
    ]


def make_blobs(sizes, width=20, seed=0, spread=0.3):
    """Return vectors and labels for Gaussian clusters of the given sizes, with most variance in four dimensions."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.arange(len(sizes)), sizes)
    scales = np.where(np.arange(width) < 4, spread, spread / 8)
    centres = rng.normal(size=(len(sizes), width))
    return centres[labels] + rng.normal(0, scales, (len(labels), width)), labels


def customer_ids(count):
    return [f"C{i:05d}" for i in range(count)]


def vector_rows(vectors, personas=None):
    personas = [None] * len(vectors) if personas is None else personas
    return list(
        zip(customer_ids(len(vectors)), np.asarray(vectors, float).tolist(), personas)
    )


def make_edge_case_vectors():
    """Build clusters with noise points. A third of the rows duplicate one vector, and some rows are invalid."""
    vectors, labels = make_blobs([110, 80, 60, 40])
    rng = np.random.default_rng(1)
    extra = [
        *rng.normal(size=(20, 20)),
        *[vectors[0]] * 160,
        *(vectors[200] * i for i in (0, 0, 1, 2, 3)),
    ]
    personas = [
        None if i % 5 == 0 else int(label) * 3 for i, label in enumerate(labels)
    ]
    personas += [40] + [-1] * (len(extra) - 1)
    valid_rows = [
        (vector.tolist(), persona)
        for vector, persona in zip([*vectors, *extra], personas)
    ]
    invalid_vectors = [
        None,
        [],
        [1.0] * 19,
        [1.0] * 21,
        *([1.0] * 19 + [last] for last in (None, math.nan, -math.inf)),
    ]
    rows = valid_rows + [(vector, 0) for vector in invalid_vectors]
    return [
        (f"C{number}", *row) for number, row in zip(rng.permutation(len(rows)), rows)
    ]


def load_valid_vectors(data_dir):
    """Return the customer IDs, vectors and personas of the valid rows, sorted by customer ID."""
    rows = (
        pq.read_table(table_path(data_dir, "shopper_vectors"))
        .sort_by("customer_id")
        .to_pylist()
    )
    rows = [
        row
        for row in rows
        if len(row["vector"] or []) == 20
        and np.isfinite(np.array(row["vector"], float)).all()
    ]
    return tuple(
        np.array([row[name] for row in rows])
        for name in ("customer_id", "vector", "persona")
    )


def make_points(spark, vectors):
    table = pa.table(
        {
            "customer_id": customer_ids(len(vectors)),
            "vector": np.asarray(vectors, float).tolist(),
        }
    )
    return Points.of(spark.createDataFrame(table), len(vectors[0]), len(vectors))


def collect_columns(df, *sort_columns):
    """Collect a DataFrame's columns as NumPy arrays, sorted by ``sort_columns`` (default: ``customer_id``)."""
    table = df.toArrow().sort_by(
        [(name, "ascending") for name in sort_columns or ["customer_id"]]
    )
    return {name: np.array(table[name].to_pylist()) for name in table.column_names}
