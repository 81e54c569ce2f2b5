"""Airline operations jobs against reference SQL, and hand-worked cases on rows made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from contrail.operators import airportstate, cleaning, connections, pointintime, ripple, weather
from contrail.plans import operations
from contrail.plans import operations_sql as sql
from tests.conftest import assert_same
from tests.test_edge_cases import ZONES, base, raw_flights

CASES = {
    "delay_chain_origins": (operations.delay_chain_origins, sql.DELAY_CHAIN_ORIGINS_SQL),
    "missed_connections": (operations.missed_connections, sql.MISSED_CONNECTIONS_SQL),
    "disruption_report": (operations.disruption_report, sql.DISRUPTION_REPORT_SQL),
    "like_for_like_carriers": (operations.like_for_like_carriers, sql.LIKE_FOR_LIKE_CARRIERS_SQL),
    "point_in_time_features": (operations.point_in_time_features, sql.POINT_IN_TIME_FEATURES_SQL),
    "recent_airport_delay": (operations.recent_airport_delay, sql.RECENT_AIRPORT_DELAY_SQL),
    "rotation_gaps": (operations.rotation_gaps, sql.ROTATION_GAPS_SQL),
    "weather_at_both_ends": (operations.weather_at_both_ends, sql.WEATHER_AT_BOTH_ENDS_SQL),
}


@pytest.mark.parametrize("name", CASES)
def test_matches_reference(spark, duck, data_dir, name):
    job, query = CASES[name]
    got = job(spark, data_dir)
    assert got.count() > 0
    assert_same(got, duck, query)


def clean(spark, rows):
    return cleaning.clean_flights(raw_flights(spark, rows))


def test_chains_and_knock_on_flights_are_the_late_legs(spark, data_dir):
    from contrail.plans import inputs

    flights = inputs.flights(spark, data_dir)
    late = flights.where(ripple.has_tail() & (F.col("ArrDelay") > 15)).count()
    total = ripple.delay_chain_origins(flights).agg(F.sum(F.col("chains") + F.col("knock_on_flights"))).first()[0]
    assert total == late


def test_one_chain_by_hand(spark):
    day = [("JFK", "600", "5"), ("LAX", "900", "20"), ("SFO", "1200", "40"), ("DEN", "1500", "15"), ("PHX", "1800", "16")]
    rows = [base(Origin=o, CRSDepTime=t, ArrDelay=a) for o, t, a in day] + [base(Origin="LAX", CRSDepTime="900", ArrDelay="99", Tail_Number="")]
    got = {tuple(r) for r in ripple.delay_chain_origins(clean(spark, rows)).collect()}
    assert got == {("LAX", 1, 1, 1, 40.0, 2), ("PHX", 1, 0, 0, 0.0, 1)}


def test_onward_flight_skips_minutes_that_only_lead_back(spark):
    def leg(o, d, dep, arr, dep_delay="0", arr_delay="0", **kw):
        return base(Origin=o, Dest=d, CRSDepTime=dep, CRSArrTime=arr, DepDelay=dep_delay, ArrDelay=arr_delay, **kw)

    rows = [
        leg("JFK", "DEN", "800", "1000", arr_delay="90"),  # is ready at 12:15 for the flight to LAX, which leaves at 12:10
        leg("DEN", "JFK", "1045", "1300"), leg("DEN", "JFK", "1100", "1300"),
        leg("DEN", "LAX", "1200", "1300", dep_delay="10"), leg("DEN", "JFK", "1200", "1300", dep_delay="99"),
        leg("DEN", "LAX", "1100", "1300", Reporting_Airline="ZZ"), leg("SFO", "DEN", "2300", "100"),
    ]
    got = connections.missed_connections(clean(spark, rows)).collect()
    assert [tuple(r) for r in got] == [("DEN", "AA", 1, 1, 100.0, 120.0)]
    rows[3] = leg("DEN", "LAX", "1200", "1300", dep_delay="15")
    assert connections.missed_connections(clean(spark, rows)).first()["missed"] == 0


def test_later_flights_and_reports_change_nothing(spark, data_dir):
    from contrail.plans import inputs

    zones = inputs.zones(spark, data_dir)
    flights = inputs.flights(spark, data_dir).select(*operations.KNOWN_FLIGHT, "DepDelay")
    reports = inputs.weather(spark, data_dir, "hub_weather")

    def known(flights, reports):
        rows = pointintime.latest_report(weather.departure_utc(pointintime.running_history(flights), zones), reports)
        return rows.where("FlightDate < '2021-06-01'")

    all_, early = known(flights, reports), known(flights.where("FlightDate < '2021-06-01'"), reports.where("obs_time < '2021-06-02 12:00:00'"))
    assert all_.count() == early.count() > 0
    assert all_.exceptAll(early).isEmpty()


def test_latest_report_by_hand(spark):
    zones = spark.createDataFrame(ZONES, "origin_iata string, origin_tz string")
    times = {"900": None, "1000": 55.0, "1059": 57.0, "1100": None, "1430": None}
    rows = [base(Origin="PHX", CRSDepTime=t) for t in times] + [base(Origin="HNL", CRSDepTime="1000")]
    # Phoenix is seven hours behind UTC. Two reports share an instant; the one at 17:58 has no temperature.
    seen = [("PHX", "2024-01-15 16:59", "50"), ("PHX", "2024-01-15 16:59", "60"), ("PHX", "2024-01-15 17:00:01", "57"), ("PHX", "2024-01-15 18:00", None)]
    seen = [(s, t, m, *["1"] * 6, None) for s, t, m in seen]
    raw = spark.createDataFrame(seen, "station string, valid string, tmpf string, dwpf string, relh string, drct string, sknt string, p01i string, vsby string, wxcodes string")
    flights = weather.departure_utc(clean(spark, rows), zones)
    got = pointintime.latest_report(flights, cleaning.clean_weather(raw, None))
    assert {str(r["CRSDepTime"]): r["temperature"] for r in got.where("Origin = 'PHX'").collect()} == times
    assert {r["CRSDepTime"]: r["report_age_sec"] for r in got.where("Origin = 'PHX'").collect()} == {900: None, 1000: 60, 1059: 3539, 1100: 0, 1430: None}
    assert got.where("Origin = 'HNL'").first()["report_age_sec"] is None


def test_airport_state_by_hand(spark):
    due = {"900": "0", "905": "-10", "930": "90", "1000": "5", "1001": "0", "1101": "0"}  # the flight of 9:30 leaves at 11:00
    rows = [base(CRSDepTime=t, DepDelay=d) for t, d in due.items()] + [base(CRSDepTime="2355", DepDelay="3000"), base(Origin="DEN", CRSDepTime="1000")]
    rows += [base(FlightDate="2024-01-17", CRSDepTime="15", DepDelay="0"), base(FlightDate="2024-01-18", CRSDepTime="200", DepDelay="0")]
    got = airportstate.recent_airport_delay(clean(spark, rows)).where("Origin = 'JFK'").collect()
    assert {(r["FlightDate"].day, r["CRSDepTime"]): tuple(r)[-3:] for r in got} == {
        (15, 900): (0, None, 0), (15, 905): (1, 0.0, 0), (15, 930): (2, -5.0, 0), (15, 1000): (1, 0.0, 1), (15, 1001): (0, None, 2), (15, 1101): (3, 95 / 3, 0),
        (15, 2355): (0, None, 0), (17, 15): (0, None, 1), (18, 200): (1, 3000.0, 0),
    }


def test_gaps_are_put_down_to_dropped_flights(spark):
    def day(tail, *more):
        legs = [base(Tail_Number=tail, ArrDelay="30"), base(Tail_Number=tail, Origin="DEN", Dest="JFK", CRSDepTime="2000")]
        return legs + [base(Tail_Number=tail, **m) for m in more]

    lost = {"Origin": "LAX", "Dest": "DEN", "CRSDepTime": "1700"}
    rows = day("none") + day("early", lost | {"CRSDepTime": "1429", "Cancelled": "1"}) + day("elsewhere", lost | {"Origin": "SFO", "Cancelled": "1"})
    rows += day("both", lost | {"Diverted": "1"}, lost | {"Cancelled": "1"}) + day("edge", lost | {"CRSDepTime": "2000", "Diverted": "1"})
    rows += day("no delay", lost | {"ArrDelay": None}) + day("", lost) + [base(Tail_Number="twice", ArrDelay="-5")] * 3
    typed = cleaning.typed_flights(raw_flights(spark, rows))
    got = {r["link"]: (r["legs"], r["inherited_minutes"]) for r in ripple.rotation_gaps(clean(spark, rows), cleaning.dropped_flights(typed)).collect()}
    assert got == {"unexplained": (3, 90.0), "cancelled": (1, 30.0), "diverted": (1, 30.0), "incomplete": (1, 30.0), "repeated": (2, 0.0)}


def test_arrival_is_the_first_one_after_departure(spark):
    zones = spark.createDataFrame(ZONES, "origin_iata string, origin_tz string")
    cases = {
        ("JFK", "LAX", "1430", "1745"): "2024-01-16 01:45", ("JFK", "LAX", "30", "2359"): "2024-01-15 07:59", ("LAX", "JFK", "2200", "630"): "2024-01-16 11:30",
        ("JFK", "DEN", "2000", "2400"): "2024-01-16 07:00", ("DEN", "LAX", "1000", "900"): "2024-01-16 17:00", ("DEN", "LAX", "1000", "1075"): None,
    }
    rows = [base(Origin=o, Dest=d, CRSDepTime=t, CRSArrTime=a) for o, d, t, a in cases] + [base(Dest="HNL", CRSArrTime="900"), base(Origin="HNL", CRSArrTime="900")]
    got = weather.arrival_utc(weather.departure_utc(clean(spark, rows), zones), zones).collect()
    assert {(r["Origin"], r["Dest"], str(r["CRSDepTime"]), str(r["CRSArrTime"])): r["arr_utc_ts"] and f"{r['arr_utc_ts']:%Y-%m-%d %H:%M}" for r in got} == cases
