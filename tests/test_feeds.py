"""Reader rules on made-up lines (all values below are invented for the tests)."""

from transitscope.sources.feeds import parse_feed, read_entrances, read_sites

from conftest import lines_df

Y_HEAD = ("vendor_id,pickup_datetime,dropoff_datetime,passenger_count,trip_distance,pickup_longitude,"
          "pickup_latitude,rate_code,store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,"
          "fare_amount,surcharge,mta_tax,tip_amount,tolls_amount,total_amount")
Y_OK = "V1,2014-04-01 08:00:00,2014-04-01 08:20:00,1,4.1,-73.99,40.75,1,N,-73.95,40.8,CRD,15,0,0.5,2,0,17.5"


def _status(spark, feed, rows):
    parsed = parse_feed(lines_df(spark, rows), feed)
    return {r["line_no"]: (r["status"], r["reason"], r["start_lat"], r["end_lat"]) for r in parsed.collect()}


def test_yellow_rules(spark):
    rows = [
        ("y/2014-04.csv", 1, Y_HEAD),
        ("y/2014-04.csv", 2, Y_OK),
        ("y/2014-04.csv", 3, Y_HEAD.upper()),
        ("y/2014-04.csv", 4, Y_OK.replace(",1,N,", ",,N,")),
        ("y/2014-04.csv", 5, Y_OK.replace(",1,N,", ",N,N,")),
        ("y/2014-04.csv", 6, Y_OK.replace(",1,N,", ",1.0,N,")),
        ("y/2014-04.csv", 7, Y_OK.replace("-73.99,40.75", ",")),
        ("y/2014-04.csv", 8, Y_OK.rsplit(",", 1)[0] + ","),
        ("y/2014-04.csv", 9, Y_OK + ",X"),
        ("y/2014-04.csv", 10, Y_OK + ",,"),
        ("y/2014-04.csv", 11, Y_OK.replace("40.75", "4O.75")),
        ("y/2014-04.csv", 12, Y_OK.replace(",1,N,", ",１,N,")),
    ]
    s = _status(spark, "yellow", rows)
    assert s[1][0] == "header" and s[3][0] == "header"
    assert s[2] == ("accepted", None, 40.75, 40.8)
    assert s[4][0] == "accepted"
    assert s[5][:2] == ("rejected", "code") and s[6][:2] == ("rejected", "code")
    assert s[7][0] == "accepted" and s[7][2] == 0.0
    assert s[8][:2] == ("rejected", "width") and s[9][:2] == ("rejected", "width")
    assert s[10][0] == "accepted"
    assert s[11][:2] == ("rejected", "number")
    assert s[12][0] == "accepted"


def test_green_header_is_exact_and_empty_coordinate_rejects(spark):
    head = ",".join(f"F{i}" for i in range(20))
    ok = "2,2014-04-01 08:00:00,2014-04-01 08:20:00,N,1,-73.99,40.75,-73.95,40.8,1,4.1,15,0,0.5,2,0,,17.5,1,1"
    rows = [
        ("g/a.csv", 1, head), ("g/a.csv", 2, ok), ("g/b.csv", 1, head.lower()),
        ("g/b.csv", 2, ok + ",,"), ("g/b.csv", 3, ok.replace("-73.99", "")), ("g/b.csv", 4, ok[:-2]),
    ]
    parsed = parse_feed(lines_df(spark, rows), "green").collect()
    s = {(r["file_name"], r["line_no"]): (r["status"], r["reason"]) for r in parsed}
    assert s[("g/a.csv", 1)] == ("header", None)
    assert s[("g/b.csv", 1)] == ("rejected", "number")
    assert s[("g/b.csv", 2)][0] == "accepted"
    assert s[("g/b.csv", 3)] == ("rejected", "number")
    assert s[("g/b.csv", 4)] == ("rejected", "width")


def test_uber_rules(spark):
    rows = [
        ("u/a.csv", 1, '"Date/Time","Lat","Lon","Base"'),
        ("u/a.csv", 2, '"4/1/2014 8:00:00",40.75,-73.99,"B1"'),
        ("u/a.csv", 3, '"4/1/2014 8:00:00",40.75,-73.99,"B1",extra'),
        ("u/a.csv", 4, ""),
        ("u/a.csv", 5, '"4/1/2014 8:00:00",40.75,-73.99'),
        ("u/a.csv", 6, '"4/1/2014 8:00:00",NaN,-73.99,"B1"'),
    ]
    s = _status(spark, "uber", rows)
    assert s[1][0] == "header" and s[2][0] == "accepted" and s[3][0] == "accepted"
    assert s[4][:2] == ("rejected", "width") and s[5][:2] == ("rejected", "width")
    assert s[6][0] == "accepted" and s[6][2] != s[6][2]  # NaN kept


def test_bike_rules(spark):
    head = ('"tripduration","starttime","stoptime","start station id","start station name",'
            '"start station latitude","start station longitude","end station id","end station name",'
            '"end station latitude","end station longitude","bikeid","usertype","birth year","gender"')
    ok = ('"600","2014-04-01 08:00:00","2014-04-01 08:10:00","1","First St","40.75","-73.99","2",'
          '"Second St","40.8","-73.95","100","Member","1980","1"')
    variant = ("Trip Duration,Start Time,Stop Time,Start Station ID,Start Station Name,Start Station Latitude,"
               "Start Station Longitude,End Station ID,End Station Name,End Station Latitude,"
               "End Station Longitude,Bike ID,User Type,Birth Year,Gender")
    rows = [
        ("b/1.csv", 1, head), ("b/1.csv", 2, ok), ("b/1.csv", 3, ok + "\r"),
        ("b/2.csv", 1, variant), ("b/2.csv", 2, ok.replace('"First St"', '"First, St"')),
        ("b/2.csv", 3, ok.replace('"1980"', '"\\N"')), ("b/2.csv", 4, ok.replace('"2","Second', '"NULL","Second')),
    ]
    parsed = {(r["file_name"], r["line_no"]): (r["status"], r["reason"])
              for r in parse_feed(lines_df(spark, rows), "bike").collect()}
    assert parsed[("b/1.csv", 1)] == ("header", None)
    assert parsed[("b/1.csv", 2)][0] == "accepted" and parsed[("b/1.csv", 3)][0] == "accepted"
    assert parsed[("b/2.csv", 1)] == ("header", None)
    assert parsed[("b/2.csv", 2)] == ("rejected", "width")
    assert parsed[("b/2.csv", 3)][0] == "accepted"
    assert parsed[("b/2.csv", 4)] == ("rejected", "number")


def test_entrances_and_sites(spark):
    head = "Division,Line,Station Name,Station Latitude,Station Longitude,Route1,Route2,Route3,Route4,Route5,Route6,Route7,Route8,Route9,Route10,Route11,Entrance Type"
    rows = [
        ("e.csv", 1, head),
        ("e.csv", 2, 'D1,Main,First St,40.75,-73.99,A,B,,,,,,,,,,Stair,"(40.75, -73.99)"'),
        ("e.csv", 3, "D1,Main,First St,40.750,-73.99,B,C,,,,,,,,,,Stair"),
        ("e.csv", 4, "D1,Main,Second St,40.76,-73.98,,,,,,,,,,,,Stair"),
        ("e.csv", 5, head),
    ]
    ent = {r["line_no"]: r for r in read_entrances(lines_df(spark, rows)).collect()}
    assert set(ent) == {2, 3, 4}
    assert ent[2]["routes"] == ["A", "B"] and ent[4]["routes"] == []
    sites = lines_df(spark, [
        ("s", 1, "[40.7,-73.9]"), ("s", 2, ""), ("s", 3, "[40.7]"), ("s", 4, " [40.6 , -73.8] "),
        ("s", 5, "[40.7,-73.9]"), ("s", 6, "[40.62,-74.40]"),
    ])
    got = [tuple(r) for r in read_sites(sites).orderBy("site_id").collect()]
    assert got == [(0, 40.6, -73.8), (1, 40.62, -74.4), (2, 40.7, -73.9)]
