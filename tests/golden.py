"""A hand-checkable set of order tables.

It has hour-band edges, month gaps, an undelivered order, an order whose
customer is unknown, a split payment with a repeated row, deliveries within
24 hours of the estimate, and zips that repeat, are unknown or lie in two
states.  All values are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from mercado.sources import SCHEMAS


def _t(text):
    return None if text is None else dt.datetime.fromisoformat(text)


ORDERS = [
    ("o1", "c1", "2016-12-31 06:59:59", "2017-01-10 00:00:00", "2017-01-05 06:00:00"),
    ("o2", "c1", "2017-01-15 07:00:00", "2017-01-20 00:00:00", "2017-01-20 15:00:00"),
    ("o3", "c2", "2017-03-10 12:59:59", "2017-03-15 00:00:00", "2017-03-16 12:00:00"),
    ("o4", "c2", "2018-01-20 13:00:00", "2018-01-30 00:00:00", "2018-01-29 01:00:00"),
    ("o5", "c3", "2018-08-31 18:59:59", "2018-09-10 00:00:00", None),
    ("o6", "cX", "2018-09-01 19:00:00", "2018-09-05 00:00:00", "2018-09-04 00:00:00"),
]
BUYERS = [("c1", "p1", 100, "sao paulo", "SP"), ("c2", "p2", 200, "rio", "RJ"),
          ("c3", "p3", 300, "bh", "MG"), ("c4", "p1", 100, "sao paulo", "SP")]
MERCHANTS = [("s1", 100, "sao paulo", "SP"), ("s2", 200, "rio", "RJ"), ("s3", 300, "bh", "MG")]
LOCATIONS = [(100, -23.5, -46.6, "alpha", "SP"), (100, -23.5, -46.6, "alpha", "SP"),
             (100, -23.6, -46.7, "beta", "SP"), (200, -22.9, -43.2, "gamma", "RJ"),
             (200, -22.9, -43.2, "gamma", "SP"), (400, -12.9, -38.5, "delta", "BA")]
PAYMENTS = [("o1", 1, "card", 1, "50.00"), ("o2", 1, "card", 3, "60.00"),
            ("o2", 2, "voucher", 1, "20.00"), ("o2", 2, "voucher", 1, "20.00"),
            ("o3", 1, "card", 3, "100.00"), ("o4", 1, "card", 2, "300.00"),
            ("o5", 1, "voucher", 1, "200.00"), ("o6", 1, "card", 1, "70.00")]
LINES = [("o1", 1, "s1", "10.00"), ("o2", 1, "s1", "20.00"), ("o2", 2, "s2", "5.00"),
         ("o3", 1, "s2", "40.00"), ("o4", 1, "s3", "99.00")]


def golden_tables(spark) -> dict:
    status = {o[0]: ("delivered" if o[4] else "shipped") for o in ORDERS}
    rows = {
        "shop_orders": [(o, c, status[o], _t(p), _t(p), _t(p), _t(d), _t(e))
                        for o, c, p, e, d in ORDERS],
        "buyers": BUYERS,
        "merchants": MERCHANTS,
        "zip_locations": LOCATIONS,
        "order_payments": [(o, s, t, i, Decimal(v)) for o, s, t, i, v in PAYMENTS],
        "order_lines": [(o, i, f"prod{i}", s, _t("2020-01-01 00:00:00"), Decimal("1.00"),
                         Decimal(f)) for o, i, s, f in LINES],
    }
    return {name: spark.createDataFrame(r, SCHEMAS[name]) for name, r in rows.items()}
