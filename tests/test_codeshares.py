"""Tests for grouping codeshare flight codes into movements, using synthetic polls."""

from airside.model import CODESHARE_POLLS_SCHEMA
from airside.plans.codeshares import find_movements
from tests.support import make_df, make_poll, make_polls_df, collect_rows


def make_codeshare_poll(poll_id, flight_code, operating_code, **overrides):
    return make_poll(poll_id, flight_iata=flight_code, **overrides) | {
        "operated_by": {"flight_iata": operating_code}
    }


def test_find_movements_resolves_chains_cycles_and_corrections(spark):
    operating_polls = [
        make_poll(1),
        make_poll(2, flight_iata="ALONE"),
        make_poll(3, arr_iata=" None"),
    ]
    codeshare_polls = [
        make_codeshare_poll(1, "b1", "alone"),
        make_codeshare_poll(2, " B1", "kt1"),
        make_codeshare_poll(3, "B1", "b1"),
        make_codeshare_poll(4, "A1", "b1"),
        make_codeshare_poll(5, "Y2", "x2"),
        make_codeshare_poll(6, "X2", "y2"),
        make_codeshare_poll(7, "P3", "unseen"),
        make_codeshare_poll(8, "B1", "", dep_scheduled=None),
        make_codeshare_poll(9, "B1", "p3", flight_date="soon"),
    ]
    result = find_movements(
        make_polls_df(spark, operating_polls),
        make_df(spark, codeshare_polls * 2, CODESHARE_POLLS_SCHEMA),
    )
    assert result.dropped_polls == 3
    assert sorted(row[3:] for row in collect_rows(result.flights)) == [
        ("ALONE", True, "ALONE", 1),
        ("B1", True, "B1", 1),
        ("KT1", True, "A1,B1,KT1", 3),
        ("UNSEEN", False, "P3,UNSEEN", 2),
        ("X2", True, "X2,Y2", 2),
    ]
