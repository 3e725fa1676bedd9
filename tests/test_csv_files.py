"""History exports as CSV files, loaded by way of CSV staging. All names and numbers are made up."""

import csv
import datetime as dt
from decimal import Decimal

from powerpanel import schemas
from powerpanel.plans import jobs

NAMES = ['Ash, Birch and "Cedar"', "Two\nLines", "Back\\slash\\", "Été – 東", "Comma,", '"Quoted"', "Inner  \t spaces", "-"]


def export(path, rows):
    """An export as other programs write it: a heading line, and quotes where a cell needs them."""
    with open(path, "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\n")
        writer.writerow(schemas.HISTORY_CSV_COLUMNS)
        writer.writerows([day, name, met, "", energy, "", "", "", ""] for day, name, met, energy in rows)


def tables(spark):
    aliases = spark.createDataFrame([("history", "NR-Ash", NAMES[0])], "source string, alias string, canonical string")
    nonstate = spark.createDataFrame([("Bulk, Buyer", "bulk consumer")], "entity_name string, kind string")
    seed = spark.createDataFrame([(i, name, "NR", False) for i, name in enumerate([*NAMES, ""], 1)],
                                 "seed_pos long, state_name string, region_code string, is_ut boolean")
    return aliases, nonstate, seed


def test_exports_are_loaded_through_staging(spark, tmp_path):
    export(tmp_path / "b.csv", [("2024-01-01", NAMES[0], "7", "9"), ("2024-01-01", NAMES[1], "1,000", "")])
    export(tmp_path / "a.csv", [("2024-01-01", NAMES[0], "1", "2"), *[("2024-01-02", f"  {name}\t", "5", str(i)) for i, name in enumerate(NAMES)],
                                ("2024-01-02", "NR-Ash", "6", "3.5"), ("2024-01-02", "Bulk, Buyer", "1", "1"), ("2024-01-02", "", "1", "1"),
                                ("2024-02-30", NAMES[0], "1", "1")])
    rows = jobs.history_files_load(spark, str(tmp_path / "*.csv"), *tables(spark)).collect()
    got = {(str(r.report_date), r.state_id): (r.energy_met_mu, r.peak_met_mw) for r in rows}
    want = {("2024-01-02", i + 1): (Decimal(i), Decimal(5)) for i in range(len(NAMES))}
    want |= {("2024-01-02", 1): (Decimal("3.5"), Decimal(6)), ("2024-01-01", 1): (Decimal(9), Decimal(7)), ("2024-01-01", 2): (None, None)}
    assert got == want and len(rows) == len(want)
