"""Small raw-line tables built inside the tests."""

from __future__ import annotations

import datetime as dt

from retail_star.sources.tables import INVOICE_LINES_SCHEMA

RECEIVED = dt.datetime(2010, 6, 1, 8, 0, 0)


def raw_lines(spark, rows):
    """Raw lines from tuples (invoice, stockcode, description, quantity,
    invoicedate, price, customer_id, country), numbered from 1."""
    data = [(i + 1, "f1.csv", RECEIVED + dt.timedelta(seconds=i), *r) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, INVOICE_LINES_SCHEMA)


# The golden input: fifteen lines that hit every cleaning rule (made up).
GOLDEN = [
    ("1001", "85123a", " white mug ", 2, "2009-12-01 07:45:00", 2.50, "100.0", "united kingdom"),
    ("1001", "22041", 'FRAME 7" SINGLE, RED', 4, "2009-12-01 07:45:00", 1.25, "100.0", "United Kingdom"),
    ("1001", "85123a", " white mug ", 2, "2009-12-01 07:45:00", 2.50, "100.0", "united kingdom"),
    ("1001", "85123A", "WHITE MUG", 2, "2009-12-01 07:45:00", 2.50, "100.0", "United Kingdom"),
    ("1001", "post", "POSTAGE", 1, "2009-12-01 07:45:00", 4.00, "100.0", "United Kingdom"),
    ("C1002", "22041", "FRAME", -1, "2009-12-02 09:00:00", 1.25, "100.0", "United Kingdom"),
    ("1003", "22041", "FRAME", 3, "2009-12-02 10:00:00", 1.25, None, "France"),
    ("1004", "22041", "FRAME", 0, "2009-12-03 11:00:00", 1.25, "400.0", "France"),
    ("1004", "22041", "FRAME", 3, "2009-12-03 11:00:00", 0.00, "400.0", "France"),
    ("1005", "21232", None, 6, "2010-01-03 10:00:00", 3.00, "200.0", "EIRE"),
    ("1005", "21232", "TRINKET BOX", 500, "2010-01-03 10:00:00", 50.00, "200.0", "EIRE"),
    ("1005", "22423", "CAKESTAND", 1, "2010-01-03 10:00:00", 8.00, "200.0", "EIRE"),
    ("1006", "21232", "TRINKET BOX", 3, "2010-04-05 12:30:00", 3.00, "100.0", "guinea-bissau"),
    ("c1007", "22423", "café stand", 5, "2009-12-31 23:59:00", 2.00, "300.0", "USA"),
    ("1008", "C2", "CARRIAGE", 17, "2010-04-05 15:00:00", 1.00, " 200.0 ", "EIRE"),
]
