"""A few days of synthetic data for a garden supply shop, covering each data quality issue that cleaning handles."""

import csv
import json

from orderloom.plans.delivery import Delivery
from orderloom.schema import CUSTOMERS, ORDER_ITEMS, ORDERS

# Records in file order.
CUSTOMER_RECORDS = [
    (58, "Odile.Marchetti@EXAMPLE.org", "Odile Marchetti", "Sep 4, 2025", "FR", "true"),
    (21, "tobias at example.org", "Tobias Wrenfield", "2025/06/30", "IE", "true"),
    (90, "k.oyelaran@example.net", 'Kemi "Kay" Oyelaran', "20250212", "N/A", "false"),
    # Dropped by email deduplication: 14 duplicates 58, and 33 is not the first customer without a valid email.
    (14, "odile.marchetti@example.org", "O. Marchetti", "2025-10-02", "FR", "true"),
    (33, "", "Walk-in", "", "", ""),
    (47, "ruta@example.lt", "Rūta Žilinskė", "17/3/2025", "LT", "true"),
    (
        62,
        "allotments@example.org",
        "Allotment Society, North",
        "2025-08-19",
        "NL",
        "true",
    ),
    (75, "window.shopper@example.net", "Never Buys", "2025-10-28", "AT", "true"),
]
ORDER_RECORDS = [
    (7305, 47, "2025-10-30T00:40:00+03:00", "shipped", 31.20, "EUR"),
    (7311, 58, "10/29/2025 16:05", "placed", "18.455", "EUR"),
    (7312, 62, "2025/10/29", "SHIPPED", 412, "EUR"),
    # Dropped as orphans: customers 14 and 33 were dropped, and customer 8 does not exist.
    (7318, 14, "2025-10-30 09:00:00", "placed", 9.90, "EUR"),
    (7319, 33, "2025-10-30 10:00:00", "placed", 4, "EUR"),
    (7326, 8, "2025-10-31 11:00:00", "shipped", 77, "EUR"),
    (7340, 21, "2025-10-31T19:30:00-05:00", "processing", 64.80, "USD"),
    (7341, 47, "Nov 1, 2025", "refunded", -64.80, "EUR"),
    (7355, 90, "20251103", "cancelled", 27.35, "EUR"),
    (7360, 62, "2025-11-03T23:59:59Z", None, 100, "EUR"),
]
ITEM_RECORDS = [
    (7312, 1, "SPADE-ASH", 8, "39.00", "Tools"),
    (7312, 2, "TWINE-50", 25, "4.00", "Sundries"),
    (7312, 5, "CATALOGUE", 25, "0", ""),
    (7305, 1, "SEED-KALE", 12, "2.60", "Seeds"),
    (7311, 1, "BULB-TULIP", 2, "-9.23", "Bulbs"),
    # Dropped as orphans: orders 7318 and 7326 were dropped, and order 7399 is not in the feed.
    (7318, 1, "SEED-KALE", 3, "3.30", "Seeds"),
    (7326, 1, "HOSE-20", 1, "77.00", "Tools"),
    (7399, 1, "TWINE-50", 1, "4.00", "Sundries"),
    (7340, 1, "CLOCHE", 3, "21.60", "Sundries"),
    (7341, 1, "CLOCHE", -3, "21.60", "Sundries"),
    (7360, 1, "SPADE-ASH", 2, "39.00", "Tools"),
    (7360, 2, "SEED-KALE", 10, "2.20", "Seeds"),
]


def write_delivery(output_dir, customers=(), orders=(), order_items=()):
    """Write the three sample feed files, appending any extra records to each."""
    paths = [
        output_dir / name for name in ("people.csv", "purchases.jsonl", "lines.csv")
    ]
    with paths[0].open("w", newline="") as file:
        csv.writer(file).writerows([CUSTOMERS.columns, *CUSTOMER_RECORDS, *customers])
    with paths[1].open("w") as file:
        file.writelines(
            json.dumps(dict(zip(ORDERS.columns, r))) + "\n"
            for r in (*ORDER_RECORDS, *orders)
        )
    with paths[2].open("w", newline="") as file:
        csv.writer(file).writerows([ORDER_ITEMS.columns, *ITEM_RECORDS, *order_items])
    return Delivery(*map(str, paths))
