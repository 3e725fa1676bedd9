import datetime as dt

from pyspark.sql import functions as F

from powerpanel.functions import html
from powerpanel.operators import reports
from powerpanel.plans import jobs

# Made-up landed report files for the tests; names, numbers and layout are invented.
GOOD = """<html><body><p>Daily report</p><table>
<tr><td>Made-up figures of all States</td></tr>
<tr><td></td></tr>
<tr><td>Region</td><td> State </td><td>Max Demand Met (MW)</td><td>Shortage during peak</td>
    <td>Energy Met (MU)</td><td>Energy Shortage (MU)</td></tr>
<tr><td>NR</td><td>Alpha &amp; Beta</td><td>1,200</td><td>10</td><td>25.5</td><td>0.5</td></tr>
<tr><td>NR</td><td>  Gamma\t</td><td>800</td><td>-</td><td>14.5</td><td>nan</td></tr>
<tr><td>NR</td><td>NR</td><td>2000</td><td>10</td><td>40</td><td>0.5</td></tr>
<tr><td></td><td>All India</td><td>2000</td><td>10</td><td>40</td><td>0.5</td></tr>
<tr><td></td><td>None</td><td></td><td></td><td></td><td></td></tr>
</table></body></html>"""

REORDERED = """<table><tr><th>Energy Met</th><th>STATE</th><th>Max Demand Met</th><th>Energy Shortage</th></tr>
<tr><td>30</td><td>Gamma</td><td>900</td><td>0</td></tr>
<tr><td>20</td><td>Old Delta</td><td>700</td><td>0</td></tr>
<tr><td>100</td><td>Total</td><td>1600</td><td>0</td></tr></table>"""

NO_HEADER = "<table><tr><td>Gamma</td><td>1</td></tr></table>"
NESTED = "<table><tr><td>State</td><td><table><tr><td>x</td></tr></table></td></tr></table>"


def _files(spark):
    t1, t2 = dt.datetime(2025, 1, 2, 6), dt.datetime(2025, 1, 3, 6)
    base = "landing/psp/grid-a/2024-2025/January 2025/"
    rows = [(base + "01.01.25_NLDC_PSP.xls", t1, GOOD.encode()),
            (base + "01.01.25_NLDC_PSP.xls", t1, GOOD.encode()),
            (base + "revised/02.01.25_NLDC_PSP.xls", t2, REORDERED.encode()),
            (base + "03.01.25_NLDC_PSP.xls", t1, NO_HEADER.encode()),
            (base + "04.01.25_NLDC_PSP.xls", t1, NESTED.encode()),
            (base + "05.01.25_NLDC_PSP.pdf", t1, b"%PDF-1.4"),
            (base + "45.01.25_NLDC_PSP.xls", t1, GOOD.encode()),
            (base + "06.01.25_NLDC_PSP.xls", t1, b"\xd0\xcf\x11\xe0\xff\xfe")]
    return spark.createDataFrame([(p, m, len(c), bytearray(c)) for p, m, c in rows],
                                 "path string, modificationTime timestamp, length bigint, content binary")


def _aliases(spark):
    return spark.createDataFrame([("report", "Old Delta", "Delta"), ("history", "GAMMA", "Gamma")],
                                 "source string, alias string, canonical string")


def test_quarantine_names_each_bad_file_once(spark):
    got = {r.path.rsplit("/", 1)[1]: r.reason for r in reports.quarantine(reports.parse_files(_files(spark))).collect()}
    assert set(got) == {"03.01.25_NLDC_PSP.xls", "04.01.25_NLDC_PSP.xls", "05.01.25_NLDC_PSP.pdf",
                        "45.01.25_NLDC_PSP.xls", "06.01.25_NLDC_PSP.xls"}
    assert "header" in got["03.01.25_NLDC_PSP.xls"] and "nested" in got["04.01.25_NLDC_PSP.xls"]
    assert "UTF-8" in got["06.01.25_NLDC_PSP.xls"]


def test_state_rows_follow_the_header_wherever_it_is(spark):
    parsed = reports.parse_files(_files(spark))
    got = {(r.report_date.day, r.state): r for r in reports.state_rows(parsed, _aliases(spark)).collect()}
    # Empty, 'nan' and 'None' cells are no names.
    assert set(got) == {(1, "Alpha & Beta"), (1, "Gamma"), (2, "Gamma"), (2, "Delta")}
    a = got[(1, "Alpha & Beta")]
    assert float(a.energy_met_mu) == 25.5 and float(a.energy_shortage_mu) == 0.5
    assert a.peak_met_mw is None and a.peak_demand_mw is None
    g = got[(1, "Gamma")]
    assert float(g.energy_met_mu) == 14.5 and g.energy_shortage_mu is None and float(g.peak_demand_mw) == 800
    assert float(got[(2, "Gamma")].energy_met_mu) == 30 and float(got[(2, "Gamma")].peak_demand_mw) == 900


def test_rollups_and_reconciliation(spark):
    parsed = reports.parse_files(_files(spark))
    regions = {(r.report_date.day, r.region) for r in reports.rollup_rows(parsed).collect()}
    assert regions == {(1, "NR"), (1, "All India"), (2, "Total")}
    recon = {r.path.rsplit("/", 1)[1]: r for r in reports.reconciliation(parsed).collect()}
    assert set(recon) == {"02.01.25_NLDC_PSP.xls"}
    assert recon["02.01.25_NLDC_PSP.xls"].state_sum == 50.0 and recon["02.01.25_NLDC_PSP.xls"].national_total == 100.0


def test_landing_status_prefers_the_spreadsheet(spark):
    files = _files(spark)
    status = reports.landing_status(files, "2025-01-01", "2025-01-07")
    got = {r.report_date.day: r.status for r in status.collect()}
    assert got[1] == "xls" and got[5] == "pdf" and got[7] == "missing"
    assert len(got) == 7


def test_manifest_lists_the_spreadsheet_before_the_pdf(spark):
    base = "landing/psp/grid-a/2024-2025/March 2025/"
    files = spark.createDataFrame([(base + "31.03.25_NLDC_PSP.pdf", dt.datetime(2025, 4, 2)), (base + "notice_1.xls", dt.datetime(2025, 4, 2))],
                                  "path string, modificationTime timestamp")
    rows = [(str(r.report_date), r.attempt, r.url_path, r.to_fetch) for r in
            reports.report_manifest(files, "2025-03-31", "2025-04-01").orderBy("report_date", "attempt").collect()]
    march, april = "Daily%20Report/PSP%20Report/2024-2025/March%202025", "Daily%20Report/PSP%20Report/2025-2026/April%202025"
    assert rows == [("2025-03-31", 1, f"{march}/31.03.25_NLDC_PSP.xls", False), ("2025-03-31", 2, f"{march}/31.03.25_NLDC_PSP.pdf", False),
                    ("2025-04-01", 1, f"{april}/01.04.25_NLDC_PSP.xls", True), ("2025-04-01", 2, f"{april}/01.04.25_NLDC_PSP.pdf", True)]
    assert reports.report_manifest(files, "2025-04-02", "2025-04-01").count() == 0
    assert {r.system for r in reports.report_manifest(files, "2025-04-01", "2025-04-01", ["grid-b", "grid-b"]).collect()} == {"grid-b"}


def test_character_references_are_decoded(spark):
    cells = {"Jamm&uacute; &amp; K&#233;r&#xE4;l&#X1F600;": "Jammú & Kérä" + "l😀", "A&B & C&;": "A&B & C&;", "&amp;lt;": "&lt;",
             "&nosuchname; &#0;&#xD800;": "&nosuchname; ��", "&NotEqualTilde;": "≂̸", "plain": "plain"}
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select("cell", html.decode_entities(F.col("cell")).alias("text"))
    assert dict(df.collect()) == cells


def test_a_landing_tree_is_parsed(spark, tmp_path):
    folder = tmp_path / "landing" / "psp" / "grid-a" / "2024-2025" / "January 2025"
    (folder / "revised").mkdir(parents=True)
    (folder / "01.01.25_NLDC_PSP.xls").write_text(GOOD)
    (folder / "revised" / "02.01.25_NLDC_PSP.xls").write_text(REORDERED)
    (folder / "02.01.25_NLDC_PSP.pdf").write_bytes(b"%PDF-1.4")
    aliases = spark.createDataFrame([("report", "Old Delta", "Delta")], "source string, alias string, canonical string")
    rows = jobs.report_tree_parse(spark, str(tmp_path), aliases, names="*.xls").collect()
    assert sorted((str(r.report_date), r.state, float(r.energy_met_mu)) for r in rows) == [
        ("2025-01-01", "Alpha & Beta", 25.5), ("2025-01-01", "Gamma", 14.5), ("2025-01-02", "Delta", 20.0), ("2025-01-02", "Gamma", 30.0)]
