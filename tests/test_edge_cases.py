"""Hand-worked cases on built rows: lenient parsing, UTC alignment, weather flags and one aircraft's day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from contrail.operators import cleaning, ripple, weather
from contrail.schema import RAW_FLIGHT_COLUMNS

ZONES = [("JFK", "America/New_York"), ("DEN", "America/Denver"), ("PHX", "America/Phoenix"),
         ("LAX", "America/Los_Angeles")]


def raw_flights(spark, rows):
    """Raw all-text flight rows from dicts of the columns that matter; the rest are null.

    Every flight, tail number and delay in this module is made up for the test.
    """
    full = [tuple(r.get(c) for c in RAW_FLIGHT_COLUMNS) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in RAW_FLIGHT_COLUMNS))


def base(**kw):
    row = {"FlightDate": "2024-01-15", "Reporting_Airline": "AA", "Origin": "JFK", "Dest": "LAX",
           "CRSDepTime": "1430", "DepDelay": "0.00", "ArrDelay": "0.00", "Cancelled": "0.00", "Diverted": "0.00",
           "Flight_Number_Reporting_Airline": "1", "Tail_Number": "N1"}
    row.update(kw)
    return row


def test_lenient_numbers_and_filters(spark):
    rows = [
        base(Flight_Number_Reporting_Airline="0.00"), base(Flight_Number_Reporting_Airline="0005"),
        base(Flight_Number_Reporting_Airline="7.90"), base(Flight_Number_Reporting_Airline="abc"),
        base(Cancelled="1.00"), base(Diverted="1.00"), base(Cancelled=None), base(ArrDelay=None),
        base(DepDelay="abc"), base(FlightDate="2024-13-45"), base(CRSDepTime="2400"),
    ]
    clean = cleaning.clean_flights(raw_flights(spark, rows))
    nums = sorted((r["Flight_Number_Reporting_Airline"] is None, r["Flight_Number_Reporting_Airline"] or 0)
                  for r in clean.collect())
    assert clean.count() == 5
    assert nums == [(False, 0), (False, 1), (False, 5), (False, 7), (True, 0)]
    r2400 = clean.where("CRSDepTime = 2400").first()
    assert r2400["DepHour"] == 24 and r2400["DayOfWeek"] == 2 and r2400["Year"] == 2024


def test_departure_utc_cases(spark):
    cases = [
        ("JFK", "2024-01-15", "1430", dt.datetime(2024, 1, 15, 19, 30)),
        ("JFK", "2024-07-15", "1430", dt.datetime(2024, 7, 15, 18, 30)),
        ("DEN", "2024-07-15", "1430", dt.datetime(2024, 7, 15, 20, 30)),
        ("PHX", "2024-07-15", "1430", dt.datetime(2024, 7, 15, 21, 30)),
        ("JFK", "2024-01-15", "5", dt.datetime(2024, 1, 15, 5, 5)),
        ("JFK", "2024-01-15", "2400", dt.datetime(2024, 1, 16, 5, 0)),
        ("LAX", "2024-12-31", "2200", dt.datetime(2025, 1, 1, 6, 0)),
        ("JFK", "2024-03-10", "230", dt.datetime(2024, 3, 10, 7, 30)),
        ("JFK", "2024-11-03", "130", dt.datetime(2024, 11, 3, 5, 30)),
        ("HNL", "2024-01-15", "1430", None),
    ]
    rows = [base(Origin=o, FlightDate=d, CRSDepTime=t, Flight_Number_Reporting_Airline=str(i))
            for i, (o, d, t, _) in enumerate(cases)]
    zones = spark.createDataFrame(ZONES, "origin_iata string, origin_tz string")
    out = weather.departure_utc(cleaning.clean_flights(raw_flights(spark, rows)), zones)
    got = {r["Flight_Number_Reporting_Airline"]: r for r in out.collect()}
    for i, (_, _, _, want) in enumerate(cases):
        assert got[i]["dep_utc_ts"] == want, cases[i]
    assert got[6]["Year"] == 2024 and got[5]["DepHour"] == 24
    assert got[9]["origin_tz"] is None and got[9]["dep_utc_hour"] is None


def test_weather_flags(spark):
    # Hourly rows as the aggregate would give them: (temperature, visibility, wind, codes).
    hourly = spark.createDataFrame(
        [(50.0, 3.0, 25.0, ""), (50.0, 2.0, 26.0, "BR"), (50.0, 1.0, 32.0, "-RA,SN"), (None, 10.0, 5.0, "FZFG"),
         (None, None, None, None)],
        "temperature double, visibility double, wind_speed double, weather_codes string",
    )
    got = [tuple(r) for r in weather.precipitation_flag(weather.weather_flags(hourly)).select(
        "has_weather_data", "is_low_visibility", "is_high_wind", "has_precipitation").collect()]
    assert got == [(1, 0, 0, None), (1, 1, 1, 0), (1, 1, 1, 1), (0, 0, 0, 1), (0, None, None, None)]


def test_weather_hourly_codes_sorted_and_distinct(spark):
    clean = spark.createDataFrame(
        [("JFK", dt.date(2024, 1, 1), 5, 50.0, "SN"), ("JFK", dt.date(2024, 1, 1), 5, 52.0, "-RA"),
         ("JFK", dt.date(2024, 1, 1), 5, None, "SN"), ("JFK", dt.date(2024, 1, 1), 6, None, None)],
        "iata_code string, obs_date date, obs_hour int, tmpf float, wxcodes string",
    )
    for c in ("dwpf", "relh", "drct", "sknt", "vsby", "p01i"):
        clean = clean.withColumn(c, F.lit(None).cast("float"))
    got = {r["obs_hour"]: r for r in weather.weather_hourly(clean).collect()}
    assert got[5]["weather_codes"] == "-RA,SN" and got[5]["temperature"] == 51.0
    assert got[6]["weather_codes"] == "" and got[6]["temperature"] is None


def test_one_aircraft_day(spark):
    legs = [("600", "20.00"), ("930", "-5.00"), ("1300", "15.00"), ("1700", "16.00")]
    rows = [base(CRSDepTime=t, ArrDelay=a, Flight_Number_Reporting_Airline=str(i)) for i, (t, a) in enumerate(legs)]
    rows += [base(CRSDepTime="800", ArrDelay="5.00", FlightDate="2024-01-16")]
    rows += [base(Tail_Number=None, CRSDepTime="800"), base(Tail_Number="", CRSDepTime="900")]
    flights = cleaning.clean_flights(raw_flights(spark, rows))
    out = ripple.ripple_features(flights, with_prior=True).orderBy("FlightDate", "CRSDepTime").collect()
    day = [r for r in out if r["Tail_Number"] == "N1" and r["FlightDate"] == dt.date(2024, 1, 15)]
    want = [(1, None, 20.0, 0.0, 0.0, None), (2, 20.0, 15.0, 20.0, 20.0, 25.0),
            (3, -5.0, 30.0, 15.0, 0.0, -20.0), (4, 15.0, 46.0, 30.0, 15.0, -1.0)]
    assert [(r["flight_leg"], r["prev_arr_delay"], r["cumulative_delay"], r["cumulative_delay_prior"],
             r["inherited_delay"], r["delay_recovery"]) for r in day] == want
    nxt = [r for r in out if r["FlightDate"] == dt.date(2024, 1, 16)][0]
    assert nxt["flight_leg"] == 1
    tailless = [r for r in out if not r["Tail_Number"]]
    assert len(tailless) == 2
    assert all(r["flight_leg"] is None and r["cumulative_delay"] is None and r["cumulative_delay_prior"] == 0.0
               for r in tailless)


def test_repeated_rows_are_separate_legs(spark):
    rows = [base(CRSDepTime="600", ArrDelay="10.00")] * 3 + [base(CRSDepTime="900", ArrDelay="4.00")]
    flights = cleaning.clean_flights(raw_flights(spark, rows))
    legs = ripple.ripple_features(flights).orderBy("flight_leg").collect()
    assert [r["flight_leg"] for r in legs] == [1, 2, 3, 4]
    assert [r["cumulative_delay"] for r in legs] == [10.0, 20.0, 30.0, 34.0]
    assert [r["prev_arr_delay"] for r in legs] == [None, 10.0, 10.0, 10.0]


def test_a_million_copies_of_one_leg(spark):
    flight = cleaning.clean_flights(raw_flights(spark, [base(ArrDelay="2.00")]))
    legs = ripple.ripple_features(flight.crossJoin(spark.range(1_000_000)).drop("id"), with_prior=True)
    got = legs.agg(F.count_distinct("flight_leg"), F.max("flight_leg"), F.max("cumulative_delay"), F.sum("cumulative_delay_prior")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 2e6, 1e6 * (1e6 - 1))
