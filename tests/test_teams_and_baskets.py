"""Team totals and product pairs against brute force, on made-up staff and baskets."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from shopfloor.operators.baskets import PART, product_pairs
from shopfloor.operators.hierarchy import team_totals


def _chain(person: int, manager: dict) -> set[int]:
    """The person and everyone above, each once, however long or circular the chain."""
    above = set()
    while person in manager and person not in above:
        above.add(person)
        person = manager[person]
    return above


def test_team_totals_equal_a_walk_up_every_chain(spark):
    draw = random.Random(8)
    manager = {i: i - 1 for i in range(1, 200)} | {0: None}                    # one long chain
    manager |= {i: draw.randrange(200, 260) for i in range(200, 260)}          # random circles with teams below them
    manager |= {300: 301, 301: 300, 302: 302, 303: 999, 304: 303, 305: 300}    # a pair, oneself, someone unknown
    own = [(i, m, draw.choice([None, draw.randrange(-50, 500)])) for i in [*manager, 998, None]
           for m in draw.sample(range(4), draw.randrange(3))]
    want = defaultdict(list)
    for person, month, amount in own:
        for boss in _chain(person, manager):
            want[boss, month].append(amount)
    want = {key: sum(a for a in amounts if a is not None) if any(a is not None for a in amounts) else None
            for key, amounts in want.items()}

    staffs = spark.createDataFrame(list(manager.items()), "staff_id bigint, manager_id bigint")
    got = team_totals(spark.createDataFrame(own, "staff_id bigint, month int, amount bigint"), staffs, ["month"]).collect()
    assert len(got) == len(want)
    assert {(r.staff_id, r.month): r.amount for r in got} == want


def test_nobody_has_a_manager(spark):
    staffs = spark.createDataFrame([(1, None), (2, None)], "staff_id bigint, manager_id bigint")
    own = spark.createDataFrame([(1, 1, 5)], "staff_id bigint, month int, amount bigint")
    assert [tuple(r) for r in team_totals(own, staffs, ["month"]).collect()] == [(1, 1, 5)]


def _baskets():
    draw = random.Random(9)
    baskets = {order: set(draw.choices(range(12), k=draw.randrange(1, 6))) for order in range(300)}
    baskets[1000] = set(range(5 * PART))  # larger than any part
    return baskets


def test_pairs_equal_a_count_over_every_basket(spark):
    baskets = _baskets()
    table = spark.createDataFrame([(o, p) for o, ps in baskets.items() for p in ps], "order_id bigint, product_id bigint")
    single = Counter(p for ps in baskets.values() for p in ps)
    both = Counter(pair for ps in baskets.values() for pair in combinations(sorted(ps), 2))
    for one_in in (50_000, 20):
        want = {pair: n for pair, n in both.items() if n >= len(baskets) / one_in}
        got = product_pairs(table, one_in).collect()
        assert len(got) == len(want)
        for r in got:
            a, b = r.product_a, r.product_b
            assert (want[a, b], single[a], single[b]) == (r.orders_both, r.orders_a, r.orders_b)
            assert abs(r.lift - r.orders_both * len(baskets) / (single[a] * single[b])) < 1e-9


def test_no_baskets(spark):
    assert product_pairs(spark.createDataFrame([], "order_id bigint, product_id bigint")).count() == 0
