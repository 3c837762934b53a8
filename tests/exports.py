"""Five small CSV exports with one test case per rule. All customers and orders are synthetic."""

from pathlib import Path

EXPORTS = {
    # A conflicting duplicate, a quoted field, a null marker, and a customer without orders.
    "customers": """customer_id,first_name,last_name,email,city,state,segment
C1,Ana,Lee,ana@example.com,Tulsa,OK,Consumer
C1,Ana,Lee,ana@example.com,Boston,MA,Consumer
C2,bo,KIM,bo@example.com,"Reno, ""Old"" Town",NV,NA
C3,Cy,Roe,cy@example.com,Provo,UT,Corporate
""",
    # One sub-category under two categories, and a status column that collides with orders.status.
    "products": """product_id,product_name,category,sub_category,brand,unit_price,status
P1,Clip,Office Supplies,Accessories,Acme,10.00,Active
P2,Cable,Electronics,Accessories,Acme,20.00,Active
""",
    # A day boundary, a null amount, an unknown customer, and a null date.
    "orders": """order_id,customer_id,order_date,status,total_amount
O1,C1,2024-01-01 09:00:00,Shipped,30.00
O2,C2,2024-01-01 23:59:59,Pending,20.00
O3,C1,2024-01-02 00:00:00,Cancelled,
O4,C9,2024-01-03 12:00:00,Shipped,10.00
O5,C2,,Shipped,5.00
""",
    # No order lines for O3, and an unknown product.
    "order_lines": """order_id,product_id,quantity,line_total
O1,P1,1,10.00
O1,P2,1,20.00
O2,P2,1,20.00
O4,P1,1,10.00
O5,P9,1,5.00
""",
    # O1 has a split payment and O2 is unpaid. The last column is not in the expected schema.
    "payments": """order_id,payment_method,payment_amount,till
O1,Card,25.00,7
O1,Voucher,5.00,7
O4,Card,10.00
""",
}


def write_exports(
    parent_dir: Path, name: str = "exports", **overrides: str | None
) -> str:
    """Write the CSV exports to a directory. An override replaces an export, or omits it if ``None``."""
    folder = parent_dir / name
    folder.mkdir(parents=True, exist_ok=True)
    for source, text in (EXPORTS | overrides).items():
        if text is not None:
            (folder / f"{source}.csv").write_text(text)
    return str(folder)
