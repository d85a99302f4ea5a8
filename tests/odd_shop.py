"""A small retail dataset of edge cases: nulls, duplicates, ties, invalid values, extreme IDs.

All data is synthetic, including the deliberately malformed CSV lines.
"""

from datetime import datetime, timedelta

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
LISTED_AT = datetime(2025, 3, 15)
MICROSECOND = timedelta(microseconds=1)

ORDERS = [
    (1, 10, "prior", 1, 0, 0, None),
    (2, 10, "prior", 2, 1, 5, 0.0),
    (3, 10, "prior", 2, 2, 6, 7.0),
    (4, 10, "train", 3, 6, 11, 7.5),
    (5, 20, "prior", 1, None, 12, 14.0),
    (6, 20, "prior", None, 7, 17, 14.25),
    (7, 20, "train", 2, -1, 18, 30.0),
    (8, 20, "train", 2, 3, 23, 30.5),
    (9, 30, "prior", 1, 3, 24, -1.0),
    (10, 30, "Prior", 2, 4, -1, -0.5),
    (11, 30, "prior ", 3, 5, None, 365.0),
    (12, 40, None, 1, 5, 9, None),
    (13, 50, "test", 4, 5, 9, None),
    (14, HIGHEST_ID, "prior", 1, 4, 23, -0.5),
    (15, HIGHEST_ID, "prior", 2, -1, None, 31.0),
    (16, 60, "prior", 1, 0, 18, None),
    (17, 70, "prior", 1, 0, 11, 1.0),
    (18, 80, "train", 1, 0, 11, None),
    (19, 30, "prior", 4, 6, 11, 2.0),
    (LOWEST_ID, 30, "prior", 5, 6, 13, 30.0),
]

PRIOR_LINES = [
    *[(1, 101, 1, 0)] * 3,
    (1, 102, 2, 0),
    (1, 102, None, 1),
    (1, 103, 3, None),
    (2, 101, 2, 1),
    (2, 101, 2, None),
    (2, 102, 1, 1),
    (2, 103, 0, 1),
    (2, 999, -1, 9),
    *[(3, 101, 1, 1)] * 2,
    (4, 101, 1, 1),
    (4, 104, 2, 1),
    (5, 104, None, None),
    (5, 105, 20, 2),
    (6, 104, 21, None),
    (6, 105, 1, -1),
    (9, 101, 1, 0),
    (9, 106, 2, 0),
    (10, 101, 1, 1),
    (10, 102, 2, 1),
    (11, 101, 1, 1),
    (12, 107, 1, None),
    (14, LOWEST_ID, 1, 0),
    (14, HIGHEST_ID, 2, 0),
    (15, LOWEST_ID, 1, 1),
    (15, HIGHEST_ID, 2, 1),
    (15, 105, 3, 0),
    (16, 108, 1, 0),
    (19, 102, 1, 0),
    (19, 103, 2, 0),
    (LOWEST_ID, 106, 1, 1),
    (LOWEST_ID, 999, 2, 0),
    (404, 101, 1, 1),
    (404, 102, 2, 1),
]

TRAIN_LINES = [
    (4, 101, 1, 1),
    (4, 101, 2, 1),
    (4, 103, 3, None),
    (4, 105, 4, 0),
    (7, 105, 1, 1),
    (8, 105, 1, 1),
    (8, 998, None, 0),
    (18, 101, 1, 0),
    (1, 108, 1, 0),
    (404, 101, 1, 0),
]

PRODUCTS = [
    (101, 'Oats, "rolled" \\ whole', 1, 1),
    (102, "  padded\r\nname\n", 1, 2),
    (103, None, 2, 3),
    (104, "", None, 4),
    (105, "🌾" * 40, 99, None),
    (106, "Crème", 3, 99),
    (107, "Cre\u0300me", 3, 5),
    (108, "Crème", 2, 1),
    (109, "#never sold", 2, 1),
]
AISLES = [(1, "bread"), (2, None), (3, "bread"), (4, "EMPTY ")]
DEPARTMENTS = [(1, "dry"), (2, "dry"), (3, "Dry"), (4, None), (5, "cold")]

_MIDNIGHT = datetime(2025, 3, 9)
LIVE_LINES = [
    (1, 900, 10, 101, 1, 1, 0, 5, 7.0, _MIDNIGHT - MICROSECOND),
    (2, 900, 10, 104, 2, 0, 0, 5, 7.0, _MIDNIGHT - MICROSECOND),
    (2, 900, 10, 104, 2, 0, 0, 5, 7.0, _MIDNIGHT - MICROSECOND),
    (3, 900, 10, 102, 3, 0, 0, 5, 7.0, _MIDNIGHT),
    (4, 901, 20, 102, 1, 2, 9, 24, None, _MIDNIGHT + timedelta(hours=2, minutes=30)),
    (
        5,
        901,
        20,
        102,
        2,
        None,
        None,
        None,
        None,
        _MIDNIGHT + timedelta(hours=2, minutes=30),
    ),
    (6, 902, 90, 104, 1, 0, 1, 23, 31.0, None),
    (7, 902, 90, 105, 2, 0, 1, 23, 31.0, None),
    (7, 902, 90, 105, 2, 0, 1, 23, 31.0, None),
    (8, 903, 10, 998, 1, 0, 2, 12, -1.0, _MIDNIGHT),
    (9, 903, 30, 106, 2, 0, 2, 12, -1.0, _MIDNIGHT),
    (10, 903, 30, 999, 3, 0, 2, 12, -1.0, _MIDNIGHT),
]

INVOICE_LINES = [
    *[(1, 101, 2, 1.5, 3.0)] * 2,
    (1, 102, -1, 4.0, -4.0),
    (2, 103, 1, None, None),
    (None, 105, 1, 0.0, 7.0),
    (3, None, None, 9.0, 9.0),
]

SERVED_LISTS = [
    (10, "a", 1, 101),
    (10, "a", 2, 101),
    (10, "a", 6, 103),
    (10, "a", 11, 105),
    (20, "a", 0, 105),
    (20, "a", 5, 998),
    (30, "a", 1, 109),
    (20, "A", 12, 105),
    (404, 'only "strangers", sadly\n', 1, 101),
    (80, "", 1, 101),
]

_CSV_LINES = [
    "order_id,user_id,eval_set,order_number,order_dow,order_hour_of_day,days_since_prior_order",
    "1,10,prior,1,0,08,",
    '50,"60","prior, ""again""",-0,99,-3,7.25',
    '51,60,"",,,,',
    "1,11, révisé ,2147483647,0,0,-1",
    "9223372036854775807,-9223372036854775808,test,1,1,1,1",
    "9223372036854775808,1,test,1,1,1,1",
    "52,60,test,2147483648,1,1,1",
    "52,60,test,+1,1,1,1",
    "52,60,test, 1,1,1,1",
    "52,60,test,١,1,1,1",
    "52,60,test,1.0,1,1,1",
    "52,60,test,1,1,1,1e3",
    "52,60,test,1,1,1,7.",
    "52,60,test,1,1,1,1\n",
    "52,60,test,1,1,1," + "9" * 60,
    ",60,test,x,1,1,1",
    "52,,test,1,1,1,1",
    ",,,,,,",
    '52,60,te"st,1,1,1,1',
    '52,60,"test"x,1,1,1,1',
    '52,60,"test,1,1,1,1',
    "52;60;test;1;1;1;1",
    "52,60,test,1,1,1,1,",
    " ",
    '53,60,"' + 'x""' * 20_000 + '",1,1,1,1',
    "",
    None,
]
ORDER_FILE_LINES = [
    *(("b.csv", number, line) for number, line in enumerate(_CSV_LINES, start=1)),
    ("a.csv", 1, "2,99,header,1,1,1,1"),
    ("a.csv", 900, "1,12,older,1,1,1,1"),
    ("é.csv", 2, "50,61,,,,,"),
]

MODEL_FILES = [
    ("1", "fine", "fpgrowth_rules", 1024, LISTED_AT - timedelta(days=91) + MICROSECOND),
    ("2", "fine", "als_model", 50 * 1024 - 1, LISTED_AT - timedelta(days=400)),
    ("3", "fine", "als_model", 1, LISTED_AT + MICROSECOND),
    ("4", "worn", "fpgrowth_rules", 1023, LISTED_AT - timedelta(days=91)),
    ("5", "worn", "ALS_MODEL", 10**9, LISTED_AT),
    ("6", "bare", None, 0, LISTED_AT),
]


def _make_padded_vector(*values: float | None) -> list[float | None]:
    return [*values, *[0.0] * (64 - len(values))]


EMBEDDINGS = [
    *((vec_id, _make_padded_vector(1.0, 2.0)) for vec_id in range(20, 35)),
    (1, _make_padded_vector(3.0, 6.0)),
    (2, _make_padded_vector(-1.0, -2.0)),
    (3, _make_padded_vector(0.0, 0.0, 1e-40)),
    (HIGHEST_ID, _make_padded_vector(3e38, 3e38, 1e38)),
    (5, _make_padded_vector()),
    (6, _make_padded_vector(1.0, None)),
    (7, _make_padded_vector(1.0, float("nan"))),
    (8, _make_padded_vector(1.0, float("-inf"))),
    (9, [1.0, 2.0]),
    (10, None),
]

TABLES = {
    "basket_orders": ORDERS,
    "order_products_prior": PRIOR_LINES,
    "order_products_train": TRAIN_LINES,
    "products": PRODUCTS,
    "aisles": AISLES,
    "departments": DEPARTMENTS,
    "live_order_lines": LIVE_LINES,
    "invoice_lines": INVOICE_LINES,
    "served_lists": SERVED_LISTS,
    "order_file_lines": ORDER_FILE_LINES,
    "model_files": MODEL_FILES,
    "embeddings": EMBEDDINGS,
}
