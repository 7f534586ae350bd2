"""Building small trade-table folders for tests."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

from tests.conftest import data_root


def schema_of(spark, name: str):
    return spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{name}.parquet")).schema


def write_table(spark, folder: str, name: str, rows: list[dict]) -> None:
    """Write ``rows`` (dicts, missing columns NULL) as ``folder/name.parquet`` with the real schema."""
    schema = schema_of(spark, name)
    tuples = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(tuples, schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))


def order(order_id: int, day: dt.date, customer_id: int = 1) -> dict:
    return {"order_id": order_id, "customer_id": customer_id, "salesperson_person_id": 1, "contact_person_id": 1,
            "order_date": day, "expected_delivery_date": day, "is_undersupply_backordered": False,
            "last_edited_when": dt.datetime.combine(day, dt.time())}


def line(line_id: int, order_id: int, qty: int, price: str | None, tax: str = "10.000") -> dict:
    return {"order_line_id": line_id, "order_id": order_id, "stock_item_id": 1, "description": "item",
            "package_type_id": 1, "quantity": qty, "unit_price": Decimal(price) if price else None,
            "tax_rate": Decimal(tax), "picked_quantity": 0, "last_edited_when": dt.datetime(2013, 1, 1)}


def movie(movie_id: int, runtime, genres=None, title: str = "T", budget: float | None = 5.0e6) -> dict:
    return {"Id": movie_id, "Title": title, "BackdropUrl": None, "Budget": budget, "CreatedBy": "x",
            "CreatedDate": None, "ImdbUrl": None, "OriginalLanguage": "en", "Overview": None, "PosterUrl": None,
            "Price": 1.0, "ReleaseDate": None, "Revenue": 1.0, "RunTime": runtime, "Tagline": None,
            "TmdbUrl": None, "UpdatedBy": None, "UpdatedDate": None, "genres": genres}


def landed(file_id: int, feed: str, name: str, content: str, minute: int = 0) -> dict:
    return {"file_id": file_id, "feed": feed, "file_name": name,
            "landed_at": dt.datetime(2020, 1, 1, 0, minute), "content": content}


def movie_file(records: list[dict]) -> str:
    return json.dumps({"movie": records}, indent=1)
