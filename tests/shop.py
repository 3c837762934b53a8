"""A synthetic retail dataset small enough to verify every report by hand."""

from datetime import datetime
from decimal import Decimal

from tillhouse.sources.feeds import schema_of

_PARSERS = {
    "long": int,
    "decimal": Decimal,
    "timestamp_ntz": datetime.fromisoformat,
    "string": str,
}

# Pipe-delimited rows in schema column order. Empty or missing fields are null.
_TABLES = {
    "src_customers": """
        1|C1|ana|Lee|a@x.example|555-1|Reno|NV|Retail
        2|C1|Ana|Other|o@x.example||Boston|MA|Trade
        3|C2|Ana|Le| A@x.example||Reno|NV|Trade
        4|C3|Cy|Roe||7|Provo|UT|Trade""",
    "src_products": """
        1|P1|Clip|Office|Small|Acme|10|Active
        2|P2|Cable|Tech|Small|Acme|20|Active
        3|P2|Cable|Tech|Small|Acme|20|Active""",
    "src_orders": """
        1|O1|C1|2024-01-01|Open|30|2024-01-01
        2|O2|C2|2024-01-01|Open|20|2024-01-03
        3|O3|C1|2024-02-19|Open|100|2024-02-19
        4|O4|c2|2024-02-20|Open|5|2024-12-02
        5|O2|C2|2024-01-01|Open|25|2024-08-01
        6||||||2024-01-03""",
    "src_order_lines": """
        O1|P1|1|10|2024-01-01
        O1|P2|1|20|2024-01-01
        O2|P2|1|18|2024-01-01
        O3|P1|10|100|2024-12-02
        O9|P1|1|7|2024-02-19""",
    "src_payments": """
        O1|Card|25|2024-01-01
        O1| card|5|2024-01-01
        O3|Cash|60|2024-02-19
        O3|Cash|-10|2024-02-20""",
    "customer_updates": """
        1|C1|ana|Lee|a@x.example|555-1|Tulsa|NV|Retail|2024-08-01|2024-08-01
        2|C4|Di|Fox||||||2024-08-02|2024-08-02""",
    "product_updates": """
        1|P1|Clip|Office|Small|Acme|12|Active|2024-02-01|2024-02-01""",
    "execution_log": """
        e1|b1|Extract_Source_to_Raw|Raw|SUCCESS|2024-01-01 00:00|2024-01-01 00:10|600
        e2|b1|Load_Dimensions|Curated|FAILED|2024-01-01 00:10|2024-01-01 00:30|0|key 17 twice
        e3|b2|Load_Dimensions|Curated|FAILED|2024-01-01 00:20|2024-01-01 00:25|0| key 204 twice
        e4|b3|Load_Dimensions|Curated|SUCCESS|2024-01-01 01:10|2024-01-01 01:11|60
        e5|b3|Load_Facts|Curated|STARTED|2024-01-01 01:11"""
    + "".join(
        f"\ng{day}|b4|Aggregate_Gold|Gold|SUCCESS|2024-02-{day:02d}||{21 if day == 11 else 10}"
        for day in range(1, 12)
    ),
    "log_calls": """
        1|e9|END|2025-01-01
        2|e9|START|2025-01-01|b9|Load_Facts|Curated
        3|e5|END|2025-01-01""",
    "watermark_writes": """
        1|Extract_Source_to_Raw|2024-01-01 00:10|b1
        2|Load_Dimensions|2023-12-31|b0
        3|Extract_Source_to_Raw""",
    "landing_files": """
        1|orders.csv|2025-01-01|order_id,Client_ID,order_date,total_amount,tip
        2|products.csv|2025-01-02|product_id,unit_price
        3|copy.csv|2025-01-03|product_id,unit_price
        4|payments.csv|2025-01-04|payment_amount""",
    # The fourth line is deliberately corrupted.
    "landing_lines": """
        1|1|N1,C1,2025-01-31,4.505,1
        3|1|N2,C1,2025-02-30,$4
        5|2|P1,11
        4|1|N"3
        6|3|P1,11""",
}


def _rows(table_name: str, text: str) -> list[dict]:
    def parse_row(line: str) -> dict:
        cells = zip(schema_of(table_name), line.strip().split("|"))
        return {
            field.name: _PARSERS[field.dataType.typeName()](x)
            for field, x in cells
            if x
        }

    return [parse_row(line) for line in text.strip().splitlines()]


def make_shop_tables() -> dict[str, list[dict]]:
    return {table_name: _rows(table_name, text) for table_name, text in _TABLES.items()}


def make_basket_tables() -> dict[str, list[dict]]:
    """Build order lines for 20 baskets with A and B (3 also with C) and 5 with only C."""
    baskets = ["ABCC"] * 3 + ["AB"] * 17 + ["C"] * 5
    lines = [
        dict(order_id=f"O{n}", product_id=p)
        for n, basket in enumerate(baskets)
        for p in basket
    ]
    return {"src_order_lines": lines}
