import datetime as dt
from collections import defaultdict
from decimal import Decimal

import pytest

from conftest import duck, normalize
from feedmart.operators.mart import MART_COLUMNS, MART_DDL
from feedmart.plans import mart
from feedmart.session import fresh_path

D1, D2 = dt.date(2024, 10, 2), dt.date(2024, 10, 3)
ORDERS_DDL = ("buy_time TIMESTAMP_NTZ, city_id BIGINT, product_id BIGINT, customer_id BIGINT, amount BIGINT, "
              "costs DECIMAL(18,2)")


def ts(s):
    return dt.datetime.fromisoformat(s)


@pytest.fixture()
def dims(spark):
    cities = spark.createDataFrame([(1, "Lisbon"), (2, "Tokyo"), (3, "Lisbon")], "id bigint, city_name string")
    products = spark.createDataFrame([(10, "tea")], "id bigint, product_name string")
    customers = spark.createDataFrame([(100, "Ana", "ACC-1", 2), (101, "Bo", None, 9)],
                                      "id bigint, customer_name string, bank_account string, city_id bigint")
    return cities, products, customers


ORDERS = [
    (ts("2024-10-02 00:00:00"), 1, 10, 100, 2, Decimal("10.00")),
    (ts("2024-10-02 23:59:59.999999"), 3, 10, 100, 3, Decimal("15.50")),
    (ts("2024-10-02 12:00:00"), 2, 99, 101, 1, None),
    (ts("2024-10-02 13:00:00"), None, 10, 999, 4, Decimal("8.00")),
    (ts("2024-10-03 00:00:00"), 1, 10, 100, 7, Decimal("70.00")),
    (None, 1, 10, 100, 5, Decimal("1.00")),
]

EXPECTED_D1 = {
    (D1, "Lisbon", "tea", "Ana", "Tokyo", "ACC-1", 5, Decimal("25.50")),
    (D1, "Tokyo", None, "Bo", None, None, 1, None),
    (D1, None, "tea", None, None, None, 4, Decimal("8.00")),
}


def test_day_merges_names_and_keeps_unmatched(spark, dims):
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    got = mart.rebuild_day(spark, orders, *dims, D1, fresh_path(spark, "dm"))
    assert got.columns == MART_COLUMNS
    assert set(map(tuple, got.collect())) == EXPECTED_D1


def test_rerun_is_idempotent_and_emptied_day_disappears(spark, dims):
    path = fresh_path(spark, "dm")
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    mart.backfill(spark, orders, *dims, D1, D2, path)
    first = normalize(mart.read_mart(spark, path).collect())
    mart.backfill(spark, orders, *dims, D1, D2, path)
    assert normalize(mart.read_mart(spark, path).collect()) == first
    assert len(mart.read_mart(spark, path, D2, D2).collect()) == 1
    fewer = spark.createDataFrame(ORDERS[:4], ORDERS_DDL)
    assert mart.rebuild_day(spark, fewer, *dims, D2, path).collect() == []
    assert set(map(tuple, mart.read_mart(spark, path, D1, D1).collect())) == EXPECTED_D1


def test_diff_lists_what_a_rebuild_would_change(spark, dims):
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    names = ("Lisbon", "tea", "Ana", "Tokyo", "ACC-1")
    stored = spark.createDataFrame([
        (D1, *names, 2, Decimal("10.00")), (D1, *names, 3, Decimal("15.50")),        # one group in two rows
        (D1, "Tokyo", None, "Bo", None, None, 1, Decimal("0.00")),                   # 0 is not NULL
        (D1, "lisbon", "tea", "Ana", "Tokyo", "ACC-1", None, None),                  # other letter case: another group
        (D2, *names, 1, Decimal("1.00"))], MART_DDL)
    got = mart.mart_day_diff(stored, orders, *dims, D1)
    assert {tuple(r) for r in got.collect()} == {
        (D1, *names, "changed", 2, 5, Decimal("25.50"), 5, Decimal("25.50")),
        (D1, "Tokyo", None, "Bo", None, None, "changed", 1, 1, Decimal("0.00"), 1, None),
        (D1, "lisbon", "tea", "Ana", "Tokyo", "ACC-1", "removed", 1, None, None, None, None),
        (D1, None, "tea", None, None, None, "added", 0, None, None, 4, Decimal("8.00"))}
    rebuilt = mart.orders_mart(orders, *dims, D1, D1)
    assert mart.mart_day_diff(rebuilt, orders, *dims, D1).collect() == []


def test_costs_take_the_last_usable_rate(spark):
    stored = spark.createDataFrame([
        (D1, "Lisbon", None, None, None, None, 1, Decimal("180.00")), (D1, "Lisbon", "tea", None, None, None, 1, None),
        (D2, None, None, None, None, None, 1, Decimal("50.00")), (dt.date(2024, 9, 1), "Tokyo", None, None, None, None, 1, None)],
        MART_DDL)
    rates = spark.createDataFrame([
        (1, ts("2024-10-01 00:00:00"), "RUB", 80.0), (3, ts("2024-10-01 00:00:00"), "RUB", 90.0),
        (4, ts("2024-10-02 00:00:00"), "RUB", float("nan")), (5, ts("2024-10-02 00:00:00"), "RUB", float("inf")),
        (6, ts("2024-10-02 00:00:00"), "EUR", 0.9), (2, ts("2024-10-03 00:00:00"), "RUB", 100.0)],
        "id bigint, currency_date timestamp_ntz, currency string, rate_USD double")
    assert {tuple(r) for r in mart.mart_costs_usd(stored, rates).collect()} == {
        (D1, "Lisbon", Decimal("180.00"), dt.date(2024, 10, 1), 90.0, 2.0),
        (D2, None, Decimal("50.00"), D2, 100.0, 0.5),
        (dt.date(2024, 9, 1), "Tokyo", None, None, None, None)}


def test_repeated_dimension_id_multiplies_sums(spark, dims):
    cities, products, customers = dims
    products = products.unionByName(products)
    orders = spark.createDataFrame(ORDERS[:1], ORDERS_DDL)
    got = mart.orders_mart(orders, cities, products, customers, D1, D1).collect()
    assert [(r.total_amount, r.total_costs) for r in got] == [(4, Decimal("20.00"))]


def test_orphans_and_repeated_ids_are_counted(spark, dims):
    cities, products, customers = dims
    got = {(r.buy_date, r.key_name): (r.total_rows, r.null_rows, r.unmatched_rows)
           for r in mart.orders_orphan_keys(spark.createDataFrame(ORDERS, ORDERS_DDL), *dims).collect()}
    assert got == {(D1, "city_id"): (4, 1, 0), (D1, "product_id"): (4, 0, 1), (D1, "customer_id"): (4, 0, 1),
                   (D2, "city_id"): (1, 0, 0), (D2, "product_id"): (1, 0, 0), (D2, "customer_id"): (1, 0, 0)}
    more = spark.createDataFrame([(1, "Porto"), (None, "Nowhere")], cities.schema)
    found = mart.dimension_key_check(cities.unionByName(more), products.unionByName(products), customers)
    assert set(map(tuple, found.collect())) == {("d_cities", 1, 2, 2), ("d_cities", None, 1, 1), ("d_products", 10, 2, 1)}


def test_reconcile_multiplies_by_repeated_ids(spark, dims):
    cities, products, customers = dims
    # The customer's own city and the product are held twice, so the mart counts the order four times.
    cities = cities.unionByName(spark.createDataFrame([(2, "Kyoto")], cities.schema))
    got = mart.mart_fact_reconcile(spark.createDataFrame(ORDERS[:1], ORDERS_DDL), cities, products.unionByName(products), customers)
    assert list(map(tuple, got.collect())) == [(D1, 1, 2, Decimal("10.00"), 8, Decimal("40.00"))]


def test_reconcile_scans_the_facts_once(spark, sf001):
    from feedmart import jobs

    plan = mart.mart_fact_reconcile(*jobs._mart_inputs(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("f_orders.parquet") == 1


def test_backfill_equals_single_days(spark, sf001):
    from feedmart import jobs

    inputs = jobs._mart_inputs(spark, sf001)
    first, last = dt.date(2024, 11, 27), dt.date(2024, 11, 30)
    whole = normalize(mart.backfill(spark, *inputs, first, last, fresh_path(spark, "dm")).collect())
    days = []
    path = fresh_path(spark, "dm")
    for i in range(4):
        d = first + dt.timedelta(days=i)
        days += mart.rebuild_day(spark, *inputs, d, path).collect()
    assert whole == normalize(days)


def plain_mart(orders, cities, products, customers, first, last):
    """The mart of a date range, added up row by row in Python."""
    def by_id(rows):
        out = defaultdict(list)
        for r in rows:
            if r["id"] is not None:
                out[r["id"]].append(r)
        return out

    cities, products, customers = (by_id(x.collect()) for x in (cities, products, customers))
    none = [defaultdict(lambda: None)]
    sums = defaultdict(lambda: [None, None])
    for o in orders.collect():
        if o["buy_time"] is None or not first <= o["buy_time"].date() <= last:
            continue
        for c in cities.get(o["city_id"], none):
            for p in products.get(o["product_id"], none):
                for cu in customers.get(o["customer_id"], none):
                    for home in cities.get(cu["city_id"], none):
                        total = sums[(o["buy_time"].date(), c["city_name"], p["product_name"], cu["customer_name"],
                                      home["city_name"], cu["bank_account"])]
                        for i, x in enumerate((o["amount"], o["costs"])):
                            if x is not None:
                                total[i] = x + (total[i] or 0)
    return [(*k, *v) for k, v in sums.items()]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_mart_equals_plain_sums(spark, data_root, tables):
    from feedmart import jobs

    inputs = jobs._mart_inputs(spark, f"{data_root}/{tables}")
    want = plain_mart(*inputs, dt.date(2024, 1, 1), dt.date(2025, 12, 31))
    assert want and normalize(mart.full_rebuild(spark, *inputs, fresh_path(spark, "dm")).collect()) == normalize(want)
    facts, sums = defaultdict(lambda: [0, 0]), defaultdict(int)
    for row in inputs[0].where("buy_time is not null").collect():
        facts[row["buy_time"].date()][0] += 1
        facts[row["buy_time"].date()][1] += row["amount"] or 0
    for row in want:
        sums[row[0]] += row[6] or 0
    got = {r["buy_date"]: (r["fact_rows"], r["fact_amount"] or 0, r["mart_amount"] or 0)
           for r in mart.mart_fact_reconcile(*inputs).collect()}
    assert got == {day: (n, amount, sums[day]) for day, (n, amount) in facts.items()}


MART_TABLES = ["f_orders", "d_cities", "d_products", "d_customers", "dm_orders", "currency_data"]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_mart_queries_match_reference_sql(spark, data_root, tables):
    from feedmart import jobs

    d = f"{data_root}/{tables}"
    con = duck(d, MART_TABLES)
    inputs = jobs._mart_inputs(spark, d)
    cases = [
        (mart.orders_orphan_keys(*inputs), mart.ORDERS_ORPHAN_KEYS_SQL),
        (mart.dimension_key_check(*inputs[1:]), mart.DIMENSION_KEY_CHECK_SQL),
        (jobs.mart_costs_usd(spark, d), mart.MART_COSTS_USD_SQL),
    ]
    for df, sql in cases:
        assert normalize(df.collect()) == normalize(con.execute(sql).fetchall())


def test_day_filter_reaches_the_parquet_scan(spark, sf001):
    from feedmart import jobs
    from feedmart.operators.mart import orders_mart

    plan = orders_mart(*jobs._mart_inputs(spark, sf001), dt.date(2024, 11, 29))._jdf.queryExecution() \
        .executedPlan().toString()
    scan = [line for line in plan.splitlines() if "f_orders.parquet" in line][0]
    assert "GreaterThanOrEqual(buy_time," in scan and "LessThan(buy_time," in scan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


@pytest.mark.parametrize("sent_whole", [10, 0])
def test_rows_to_write_are_the_mart(spark, dims, monkeypatch, sent_whole):
    from feedmart.operators import mart as operators

    monkeypatch.setattr(operators, "SENT_WHOLE", sent_whole)
    monkeypatch.setattr(mart, "PART_ORDERS", 2)
    orders = spark.createDataFrame(ORDERS, ORDERS_DDL)
    got = mart.full_rebuild(spark, orders, *dims, fresh_path(spark, "dm")).collect()
    assert {tuple(r) for r in got} == EXPECTED_D1 | {(D2, "Lisbon", "tea", "Ana", "Tokyo", "ACC-1", 7, Decimal("70.00"))}
    assert len(got) == 4


def test_full_rebuild_moves_rows_by_customer_and_by_date_only(spark, sf001, monkeypatch):
    from feedmart import jobs

    written = []
    monkeypatch.setattr(mart, "overwrite_table", lambda rows, *_: written.append(rows))
    monkeypatch.setattr(mart, "read_mart", lambda *_: None)
    mart.full_rebuild(spark, *jobs._mart_inputs(spark, sf001), "")
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    # Order lines and customers meet, then each date's rows do.
    assert plan.count("Exchange hashpartitioning") == 3
