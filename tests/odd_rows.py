"""A small test dataset in which nearly every row is an edge case.

All names and email addresses are synthetic, and the malformed values are intentional.
"""

from datetime import date
from decimal import Decimal

from tests.support import utc

LARGE_INT = 2**62

STORED_CUSTOMERS = [
    (1, "ann@example.com", "Ann | Trade\r\nDesk", date(2022, 1, 31), "NA", True),
    (2, "ANN@example.com", None, date(2022, 1, 1), "de", False),
    (3, "anna@example.com", "Anna 🌿", date(2023, 8, 5), None, None),
    (4, "änn@example.com", "", None, "Z ", True),
    (5, None, "No Address", date(2022, 2, 1), None, False),
    (6, None, "Never Orders", date(2022, 2, 2), "DE", True),
    (7, "", "Empty Address", date(2022, 2, 3), "DE", True),
    (8, "🌿", "word " * 900, date(2022, 2, 3), "DE", True),
    (-9, "nan@example.com", "Swapped Letters", date(2021, 12, 31), "DE", True),
    (LARGE_INT, "ann@example.com", "Third Ann", date(2022, 1, 15), "DE", True),
]

_ORDERS = [
    (10, 1, "2023-03-25 23:59:59.999999", "placed", "10.00", "EUR"),
    (11, 1, "2023-03-26 00:09:59.999999", "shipped", "10.00", "EUR"),
    (12, 1, "2023-03-26 00:20:00", "cancelled", "10.00", "EUR"),
    (13, 1, "2023-03-26 00:09:59.999999", "refunded", "10.00", "EUR"),
    (14, 2, "2023-03-28 12:00:00", "shipped", "5.00", None),
    (15, 2, "2023-03-28 12:00:00", "processing", "5.00", None),
    (16, 2, "2023-04-01 13:30:00", "refunded", "5.00", None),
    (17, 3, "2023-04-01 14:30:00.5", "unknown", "-5.00", "eur"),
    (18, 3, "2023-04-02 00:00:00", "refunded", "-0.01", "€  "),
    (19, 4, "2023-04-02 05:00:00", "shipped", "0.00", "EUR"),
    (20, 99, "2023-04-09 05:00:00.75", "unknown", "9999999999.99", "EUR"),
    (21, 5, "2023-06-30 23:59:59", "Shipped", "7.25", "USD"),
    (22, 8, "2023-07-01 00:00:00", "cancelled", "7.25", "USD"),
    (23, 1, "2023-12-31 23:59:59", "unknown", "1.00", "EUR"),
    (LARGE_INT, LARGE_INT, "2022-12-31 11:00:00", "placed", "40.00", "EUR"),
]
STORED_ORDERS = [
    (oid, cid, utc(ts), status, Decimal(amount), currency)
    for oid, cid, ts, status, amount, currency in _ORDERS
]

_ORDER_ITEM_ROWS = [
    *(
        (oid, line_no, sku, 1, "2.00", "Tea")
        for oid in (10, 11, 12, 14, 15)
        for line_no, sku in enumerate(["A-1", "B|2", "é-3"], 1)
    ),
    (15, 7, "A-1", 2, "20.00", "TEA"),
    (15, 9, "A-1", 3, "0.00", None),
    (16, 1, "a-1 ", 1, "5.00", "Pots"),
    (17, 1, "A-1", -2, "-1.00", "Pots"),
    (17, 2, "B|2", 0, "0.20", "Tea"),
    (19, 1, "\U0001f33f", 1, "3.00", None),
    (19, 2, "\U0001f33f", -1, "3.00", None),
    (19, 3, "Ａ", 4, "0.00", "Pots"),
    (20, 1, "", 2_000_000_000, "9999999999.99", ""),
    (20, 2, "", 2_000_000_000, "1.00", ""),
    (23, 1, "A-1", 1, "1.00", "Tea"),
    (77, 1, "A-1", 1, "0.00", "Tea"),
    (LARGE_INT, LARGE_INT, "B|2", 1, "0.00", "Tea"),
]
STORED_ORDER_ITEMS = [
    (oid, line_no, sku, qty, Decimal(price), category)
    for oid, line_no, sku, qty, price, category in _ORDER_ITEM_ROWS
]

RAW_CUSTOMERS = [
    (5, 31, "Bo@Example.com", "Bo", "2024-01-01T00:30:00+02:00", "Z", True),
    (7, 30, "bo@example.com", "Bo Again", "2024/01/02", "ZA", True),
    (9, 32, "not an address", "NULL", "soon", "NA", None),
    (11, 33, None, "Second Without", "N/A", "ZAF", False),
    (12, 34, " padded@example.com", "Third Without", None, " ZA", True),
    (13, None, "cy@example.com", "No Id", "13/04/2020", "ZA", True),
    (15, 35, "cy@example.com", "Loses To No Id", "05/04/2020", "ZA", True),
    (17, 36, "di@example.com", "Di", "Feb 9, 2024", "ZA", True),
    (19, 36, "di.new@example.com\n", "Di Moved", " 20240229 ", "ZAF", False),
    (20, 37, "di.new@example.com\n", "Chained", "2023-02-29", "za   ", True),
    (21, 37, "anna@example.com", "Chained Further", "11:30:00", "  ", True),
    (23, 1, "ann@example.com", "Ann | Trade\r\nDesk", "2022-01-31", "NA", True),
    (25, -9, "NAN@example.com", "Swapped Letters", "12/31/2021 7:05", "DE ", True),
    (27, -9, "NAN@example.com", "Swapped Letters", "12/31/2021 7:05", "DE ", True),
]

RAW_ORDERS = [
    (-4, 40, 31, "2024-03-05T01:12:00+02:00", "placed", "1.005", "EU"),
    (2, 40, 31, "2024-03-06 10:00:00", "Shipped", " -1.005 ", "EUR  "),
    (3, 40, 30, "2024-03-05 10:00:00", "shipped", "3", "EUR"),
    (4, 40, 31, "junk", "shipped", "4", "EUR"),
    (5, 41, 32, "2024-03-05 09:59:59.5", None, "1e2", "EURO"),
    (6, 42, 33, "3/6/2024 9:05", " placed ", ".5", "NA"),
    (7, None, 31, "20240306", "", "NA", None),
    (8, 43, None, "2024/03/06", "unknown", "2.", ""),
    (9, 44, 404, "Mar 6, 2024", "refunded", "+7", "EUR"),
    (10, 45, 36, "2024-03-06T00:00:00Z", "placed", "9999999999.995", "EUR"),
    (11, 46, 36, None, "placed", None, "EUR"),
    (12, 47, 36, "2024-03-07T23:00:00-08:00", "cancelled", "12,50", "EUR"),
    (13, 10, 1, "2023-03-25T23:59:59.999999Z", "placed", "10.000", "EUR"),
    (14, 21, 5, "2023-04-02 06:00:00", "shipped", "7.25", "USD"),
    (15, 22, 8, "2023-07-01", "refunded", "7.25", None),
    (16, 48, 37, "2024-03-08", "processing", "0", "EUR"),
    (17, 48, 37, "2024-03-08", "processing", "0", "EUR"),
    (18, 49, 35, "2024-03-08", "placed", "8", "EUR"),
]

RAW_ORDER_ITEMS = [
    (40, 1, "A-1", 2, "-3.50", "Tea"),
    (40, 1, "A-1", 2, "3.5", "Tea"),
    (40, 1, "A-1", 2, "3.5", "Tea"),
    (40, 1, None, 9, "1", "Tea"),
    (40, 2, "B|2", 1, "1", "Tea"),
    (40, 2, "B|2", 1, "1", None),
    (40, 3, " b ", -1, "0", "n/a"),
    (40, 3, " b ", -1, "0.001", None),
    (41, 1, "NULL", 1, "1", "Tea"),
    (41, 2, "A-1", None, "1", "Tea"),
    (41, None, "A-1", 1, "1", "Tea"),
    (41, 3, "A-1", 1, "NaN", "Tea"),
    (41, 4, "A-1", 1, "1e10", "Tea"),
    (None, None, None, None, None, None),
    (49, 1, "A-1", 1, "free", "Tea"),
    (49, None, "A-1", 1, "1", "Tea"),
    (10, 1, "A-1", 1, "2", "Tea"),
    (11, 1, "A-1", 1, "2", "#N/A"),
    (11, 4, "C", 0, "2", "Pots"),
    (-1, 1, "C", 1, "2", "Pots"),
    (104, 1, "C", 1, "2", "Pots"),
    (104, 1, "C", 1, "2", "Pots"),
]

_EXCHANGE_RATE_ROWS = [
    (9, "EUR", "2023-03-25", "1.100000"),
    (4, "EUR", "2023-03-25", "7.000000"),
    (5, "EUR", "2023-03-26", "1.000500"),
    (10, "EUR", "2023-03-26", "0"),
    (11, "EUR", "2023-04-01", "-2"),
    (12, "EUR", "2023-04-09", None),
    (13, "EUR", "2024-01-01", "3"),
    (14, "eur", "2023-04-01", "0.101000"),
    (15, "€", "2023-01-01", "1"),
    (16, "USD", "2023-01-01", "0.9"),
]
EXCHANGE_RATES = [
    (n, currency, date.fromisoformat(day), rate and Decimal(rate))
    for n, currency, day, rate in _EXCHANGE_RATE_ROWS
]

_CUSTOMER_HEADER = "customer_id,email,full_name,signup_date,country_code"
_ITEM_HEADER = "order_id,line_no,sku,quantity,unit_price,category"
_ORDER_JSON_TEMPLATE = '{"order_id": %s, "customer_id": %s, "order_ts": "%s", "status": "placed", "total_amount": %s}'


def _build_archive_rows(*files):
    lines = [
        (delivery, file_name, line)
        for delivery, file_name, content in files
        for line in content
    ]
    return [(10 * index - 25, *line) for index, line in enumerate(lines)]


CUSTOMER_CSV_LINES = _build_archive_rows(
    # The read order of these two files differs from their alphabetical order.
    (
        "shop 1/é",
        "z.csv",
        [
            "",
            f"{_CUSTOMER_HEADER},is_active",
            '"2",Al@example.com,"Al, ""Jr""",,NA,TRUE',
        ],
    ),
    (
        "shop 1/é",
        "a.csv",
        [_CUSTOMER_HEADER, "1,al@example.com, Al ,2024-07-01,D", "", "3,,,,"],
    ),
    (
        "007",
        "c.csv",
        [_CUSTOMER_HEADER, "x,a,b,c,d", "1,a,b", _CUSTOMER_HEADER, "4,a,b,someday,DE"],
    ),
    ("007", "d.csv", ["email,customer_id", "a,1"]),
    ("", "only a header.csv", [_CUSTOMER_HEADER]),
    (
        "twice",
        "c.csv",
        [_CUSTOMER_HEADER, "1,a@example.com,A,,DE", "1,b@example.com,B,,DE"],
    ),
)

ORDER_JSONL_LINES = _build_archive_rows(
    (
        "shop 1/é",
        "o.jsonl",
        [
            _ORDER_JSON_TEMPLATE % (1, 2, "2024-07-01", "1.005"),
            "",
            _ORDER_JSON_TEMPLATE % (2, 1, "2024-07-01", '"free"'),
            _ORDER_JSON_TEMPLATE % (3, 3, "7/1/2024", '"1e1"'),
            _ORDER_JSON_TEMPLATE % (4, "null", "20240701", "25e-1"),
        ],
    ),
    (
        "007",
        "o.jsonl",
        [
            "[]",
            "{}",
            "{'order_id': 1}",
            _ORDER_JSON_TEMPLATE % ('"1"', 1, "", 1),
            _ORDER_JSON_TEMPLATE % (1, 1, "soon", 1),
        ],
    ),
    ("orders only", "o.jsonl", [_ORDER_JSON_TEMPLATE % (1, 1, "2024-07-01", 1)] * 2),
)

ITEM_CSV_LINES = _build_archive_rows(
    (
        "shop 1/é",
        "i.csv",
        [
            _ITEM_HEADER,
            '1,1,"12"" A",-1,-2.5,',
            "2,1,A,1,free,Tea",
            "2,1,A,1,1,Tea",
            ",1,A,1,1,Tea",
        ],
    ),
    (
        "007",
        "i.csv",
        [_ITEM_HEADER, "1,1,A,2147483648,1,Tea", '1,1,"A,1,1,Tea', "1,1,A,1,1,Tea,"],
    ),
    ("nothing but a wrong header", "i.csv", ["", _CUSTOMER_HEADER]),
)

TABLES = {
    "stored_customers": STORED_CUSTOMERS,
    "stored_orders": STORED_ORDERS,
    "stored_order_items": STORED_ORDER_ITEMS,
    "raw_customers": RAW_CUSTOMERS,
    "raw_orders": RAW_ORDERS,
    "raw_order_items": RAW_ORDER_ITEMS,
    "customer_csv_lines": CUSTOMER_CSV_LINES,
    "order_jsonl_lines": ORDER_JSONL_LINES,
    "item_csv_lines": ITEM_CSV_LINES,
    "exchange_rates": EXCHANGE_RATES,
}
