"""Proposed links against hand-worked rows and against trying all pairs. All addresses are made up for the tests."""

from __future__ import annotations

import random

import pytest

from rillbill.operators import services
from rillbill.plans import proposals
from rillbill.sources.tables import load_tables
from tests.golden import golden_tables
from tests.test_premises import edit_distance


def tables_of(spark, rows):
    """Tables with one active account for each (account, lot, address or None, rate code)."""
    lots = {lot: (lot, *(address.split(" ", 1) if address else (None, "Elm"))) for _, lot, address, _ in rows}
    return golden_tables(
        spark,
        lots=[(lot, number, "", name, "Northport", "CA", "90001", "SINGLE FAMILY", "DOM") for lot, number, name in lots.values()],
        accounts=[(account, 1, lot, 4, "ACTIVE") for account, lot, _, _ in rows],
        service_rates=[(account, 1, code, None) for account, _, _, code in rows])


def proposed(tables):
    return sorted((r.sewer_cust_no, r.water_cust_no, r.distance) for r in proposals.proposed_water_links(tables).collect())


def test_closest_accounts_pair_up_once(spark):
    rows = [
        (1, 1, "10 Alder St", "SW1"), (2, 2, "10 Aldr St", "WA1"),        # one letter missing
        (3, 3, "10 Aldxr St", "SW1"),                                     # as near to account 2, but later
        (4, 4, "20 Birch Ave", "SW1"), (5, 5, "20 Birch Ave Unit 12", "WA1"),  # a unit, eight more characters
        (6, 6, "30 Cedar Ln", "SW1"), (7, 7, "31 Cedar Ln", "WA1"),       # another number
        (8, 8, None, "SW1"), (9, 8, None, "WA1"),                         # one lot without an address
        (10, 10, "40 Dune Rd", "SW1"), (11, 11, "40 Dune Road", "WA1"),   # one address once normalized: linked already
        (12, 12, "50 Fir Way", "SW1"), (13, 13, "50 Firs Ways", "WA1"), (14, 14, "50 Firs Way", "WA1"),  # the nearer one
    ]
    assert proposed(tables_of(spark, rows)) == [(1, 2, 1), (4, 5, 8), (8, 9, 0), (12, 14, 1)]


def greedy(sewer, water):
    """The proposals by trying all pairs of (account, lot, normalized address)."""
    possible = []
    for s, s_lot, a in sewer:
        for w, w_lot, b in water:
            if s_lot == w_lot:
                possible.append((0, s, w))
            elif a and b and number(a) and number(a) == number(b):
                distance = edit_distance(a, b)
                if distance <= 3 or a.startswith(b + " ") or b.startswith(a + " "):
                    possible.append((distance, s, w))
    taken, found = set(), []
    for distance, s, w in sorted(possible):
        if not {("s", s), ("w", w)} & taken:
            taken |= {("s", s), ("w", w)}
            found.append((s, w, distance))
    return sorted(found)


def number(address):
    return address[:len(address) - len(address.lstrip("0123456789"))]


def wanted(tables):
    water, sewer = services.water_services(tables, None).collect(), services.sewer_services(tables, None).collect()

    def left(rows, others):
        accounts, places = {(r.cust_no, r.cust_sequence) for r in others}, {r.norm_key for r in others} - {None}
        return {((r.cust_no, r.cust_sequence), r.lot_no, r.norm_key) for r in rows
                if (r.cust_no, r.cust_sequence) not in accounts and r.norm_key not in places}

    return greedy(left(sewer, water), left(water, sewer))


def assert_same(tables):
    found = [((r.sewer_cust_no, r.sewer_cust_sequence), (r.water_cust_no, r.water_cust_sequence), r.distance)
             for r in proposals.proposed_water_links(tables).collect()]
    assert sorted(found) == wanted(tables)
    return found


def test_crowded_addresses_equal_trying_all_pairs(spark):
    chosen = random.Random(5)
    streets = ["Oak", "Oaks", "Oak A", "Oa", "Oaken", "Elk", "Elm Row", "Elm Row B", "O", "Ok Row"]
    places = [f"{n} {street}" for n in (7, 77) for street in streets]
    # One side for each address, so that none is ruled out, and many accounts at some of them.
    sides = {place: chosen.choice(["SW1", "WA1"]) for place in places}
    picked = [chosen.choice(places[:6] + places) for _ in range(250)]
    numbers = chosen.sample(range(1, 1000), len(picked))
    rows = [(account, places.index(place) + 1, place, sides[place]) for account, place in zip(numbers, picked)]
    assert len(assert_same(tables_of(spark, rows))) > 30


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_tables_equal_trying_all_pairs(spark, data_dir, folder):
    assert_same(load_tables(spark, f"{data_dir}/{folder}"))
