import os

import numpy as np

from geoweave.sources.csv import audit_csv_lines, parse_csv_lines, read_hotels_csv

# Made-up feed lines covering the dirt the parser must absorb.
LINES = [
    "id,name,country,city,address,latitude,longitude",
    "Id,Name,Country,City,Address,Latitude,Longitude",
    '1,Alpha Inn,US,Lina,"5 Main St, Lina, US",41.70064,-91.607',
    "2,Beta,DE,Berlin,Tiergarten Berlin,NA,13.4",
    "3,Gamma,FR,Paris,1 Rue, ,null",
    "x,Delta,IT,Roma,Via Roma,41.9,12.5",
    "H-5,Eps,ES,Madrid,Calle,NaN,-3.7",
    "6,Short,GB",
    "7,Long,GB,London,Street,51.5,-0.1,extra,more",
    "8,Ünïcode Hôtel, fr,Zoë ,Straße 1\tx,48.1,11.5",
]


def parsed(spark):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(LINES)], "n int, line string")
    return {r.n: r for r in parse_csv_lines(df, keep=["n"]).collect()}


def test_line_parsing_rules(spark):
    rows = parsed(spark)
    assert rows[0].id is None and rows[0].latitude is None and rows[0].name == "name"
    assert rows[2].address == "5 Main St, Lina, US" and rows[2].latitude == float(np.float32("41.70064"))
    assert rows[3].latitude is None and abs(rows[3].longitude - 13.4) < 1e-6
    assert rows[4].latitude is None and rows[4].longitude is None
    assert rows[5].id is None and rows[5].name == "Delta"
    assert rows[6].id is None and rows[6].latitude != rows[6].latitude  # NaN
    assert rows[7].id == 6 and rows[7].country == "GB" and rows[7].city is None
    assert rows[8].longitude is not None and abs(rows[8].longitude + 0.1) < 1e-6
    assert rows[9].country == " fr" and rows[9].city == "Zoë " and rows[9].address == "Straße 1\tx"


def test_lines_parse_like_files(spark, scratch):
    folder = os.path.join(scratch, "feed")
    os.makedirs(folder)
    with open(os.path.join(folder, "part-1.csv"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(LINES) + "\n")
    from_files = read_hotels_csv(spark, folder).collect()
    from_lines = [parsed(spark)[i] for i in range(len(LINES))]
    key = lambda r: repr(tuple(r[c] for c in ("id", "name", "country", "city", "address")))
    assert sorted(map(key, from_files)) == sorted(map(key, from_lines))
    assert len(from_files) == len(LINES)


def test_audit_statuses(spark):
    df = spark.createDataFrame(
        [(i, "f", i + 1, line) for i, line in enumerate(LINES)],
        "line_id long, src_file string, line_no int, line string",
    )
    got = {r.line_id: (r.n_fields, r.status) for r in audit_csv_lines(df).collect()}
    assert got[0] == (7, "header") and got[1] == (7, "header")
    assert got[2] == (7, "ok")
    assert got[3] == (7, "bad_value")
    assert got[4] == (7, "bad_value")
    assert got[5] == (7, "bad_value")
    assert got[6] == (7, "bad_value")
    assert got[7] == (3, "short")
    assert got[8] == (9, "long")
    assert got[9] == (7, "ok")
