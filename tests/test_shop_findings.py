"""Lead times, daily snapshots, repairs and references, against plain loops over the same rows."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.plans import cleaning, lanes, references, repairs, snapshots
from quayside.plans.backlog import OPEN_STATUSES
from quayside.plans.features import CleanTables, order_feature_store
from quayside.sources.tables import FEATURE_INPUTS, RAW_TABLES, read_tables

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module")
def clean(spark, sf0001):
    return CleanTables(read_tables(spark, sf0001, FEATURE_INPUTS)).stored()


def lead_days(watched, share):
    """Smallest number of days by which ``share`` arrived; ``watched`` holds (days, arrived)."""
    under_way = 1.0
    for day in range(max(days for days, _ in watched) + 1):
        waiting = sum(days >= day for days, _ in watched)
        under_way *= 1 - sum(days == day and arrived for days, arrived in watched) / waiting
        if 1 - under_way >= share - 1e-9:
            return day
    return None


@pytest.mark.parametrize(("as_of", "share"), [(dt.datetime(2018, 10, 17), 0.9), (dt.datetime(2018, 3, 1, 12), 0.5)])
def test_lead_times_equal_a_plain_estimate(clean, as_of, share):
    customers = {row.customer_id: row.customer_state for row in clean.customers.collect()}
    sellers = {row.seller_id: row.seller_state for row in clean.sellers.collect()}
    sources = defaultdict(set)
    for row in clean.items.collect():
        if row.seller_id in sellers:
            sources[row.order_id].add(sellers[row.seller_id])
    watched = defaultdict(list)
    for row in clean.orders.collect():
        bought, delivered = row.order_purchase_timestamp, row.order_delivered_customer_date
        usable = delivered if row.order_status == "delivered" else row.order_status in OPEN_STATUSES and not delivered
        if usable and bought and bought < as_of and row.customer_id in customers:
            arrived = bool(delivered and delivered < as_of)
            days = ((delivered if arrived else as_of).date() - bought.date()).days
            for state in sources[row.order_id] if days >= 0 else ():
                watched[state, customers[row.customer_id]].append((days, arrived))
    found = {
        (row.seller_state, row.customer_state): (row.orders, row.arrived_orders, row.lead_days)
        for row in lanes.lane_lead_times(clean, str(as_of), share).collect()
    }
    assert found == {lane: (len(rows), sum(arrived for _, arrived in rows), lead_days(rows, share)) for lane, rows in watched.items()}
    assert len({days for _, _, days in found.values()}) > 5


def test_snapshots_equal_looking_at_each_evening(spark, clean, sf0001):
    labels = {row.order_id: row.is_late_delivery for row in order_feature_store(read_tables(spark, sf0001, FEATURE_INPUTS)).collect()}
    limits = defaultdict(list)
    for row in clean.items.where("shipping_limit_date IS NOT NULL").collect():
        limits[row.order_id].append(row.shipping_limit_date)
    wanted = {}
    for row in clean.orders.collect():
        day = dt.date(2017, 6, 1)
        while row.order_id in labels and day <= dt.date(2018, 2, 10):
            end = dt.datetime.combine(day, dt.time()) + DAY
            before = lambda time: time is not None and time < end
            if before(row.order_purchase_timestamp) and not before(row.order_delivered_customer_date):
                shipped, approved = before(row.order_delivered_carrier_date), before(row.order_approved_at)
                wanted[row.order_id, day] = (
                    "shipped" if shipped else "approved" if approved else "created",
                    (day - row.order_purchase_timestamp.date()).days,
                    (row.order_estimated_delivery_date.date() - day).days,
                    not shipped and any(map(before, limits[row.order_id])),
                    labels[row.order_id],
                )
            day += DAY
    rows = snapshots.open_order_snapshots(clean, "2017-06-01", "2018-02-10").collect()
    assert {(row.order_id, row.day): tuple(row[2:]) for row in rows} == wanted
    assert len(rows) == len(wanted) > 500


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_repairs_lead_to_clean_tables(spark, request, folder):
    raw = read_tables(spark, request.getfixturevalue(folder), cleaning.RULES)
    listed = defaultdict(dict)
    for row in repairs.source_repair_list(raw).collect():
        assert row.raw_value != row.clean_value
        assert row.column_name not in listed[row.table_name, row.row_id, row.row_number]
        listed[row.table_name, row.row_id, row.row_number][row.column_name] = (row.raw_value, row.clean_value)
    count = sum(map(len, listed.values()))
    mended = {}
    for table, rule in cleaning.RULES.items():
        kept = cleaning.kept_raw_rows(raw[table], table)
        rows = []
        for row in kept.select(*[F.col(name).cast("string") for name in kept.columns]).collect():
            number = int(row[rule.grouped[0]]) if rule.grouped and row[rule.grouped[0]] is not None else None
            values = row.asDict()
            for name, (before, after) in listed.pop((table, row[rule.text_key].strip(" "), number), {}).items():
                assert values[name] == before
                values[name] = after
            rows.append(tuple(values.values()))
        text = spark.createDataFrame(rows, ", ".join(f"{name} string" for name in kept.columns))
        mended[table] = text.select(*[F.col(field.name).cast(field.dataType) for field in kept.schema])
    assert count > 20 and not listed
    assert repairs.source_repair_list(mended).count() == 0


def plain_references(tables):
    held = {}
    for table, rows in tables.items():
        for name, kind in rows.dtypes:
            if kind in ("string", "tinyint", "smallint", "int", "bigint"):
                values = (row[0] for row in rows.select(F.col(f"`{name}`")).collect())
                values = (value.strip(" ").lower() if isinstance(value, str) else value for value in values)
                held[table, name] = Counter(value for value in values if value is not None and value != "")
    return {
        (*child, *parent): (len(ours), len(ours.keys() & theirs.keys()), sum(n > 1 for n in theirs.values()))
        for child, ours in held.items() for parent, theirs in held.items()
        if child != parent and ours.keys() & theirs.keys()
    }


def test_references_equal_comparing_all_columns(spark, sf0001):
    # Made-up columns: one name with a dot, numbers of two widths, text that looks like a number.
    made_up = spark.createDataFrame([(1, 1, "1", " Ä"), (2, 1, "x", "ä "), (None, 3, " ", None)], "`a.b` int, value long, place string, c string")
    other = spark.createDataFrame([("ä", 1.0, [1]), ("X", 2.0, None)], "value string, d double, e array<int>")
    shop = read_tables(spark, sf0001, RAW_TABLES)
    for tables in ({"one": made_up, "two": other, "none": made_up.limit(0)}, shop):
        rows = references.reference_discovery(tables).collect()
        assert {tuple(row[:4]): (row.child_values, row.found_values, row.repeated_parents) for row in rows} == plain_references(tables)
        assert all(math.isclose(row.found_share, row.found_values / row.child_values) for row in rows)
    with pytest.raises(ValueError, match="No text"):
        references.reference_discovery({"two": other.select("d")})
