"""One micro-batch of a made-up report file, applied twice to a warehouse without history."""

import datetime as dt
from decimal import Decimal

from powerpanel import schemas
from powerpanel.streaming import report_stream

PAGE = b"""<table><tr><td>State</td><td>Energy Met</td></tr><tr><td>Gamma</td><td>30</td></tr>
<tr><td>Unheard Of</td><td>20</td></tr></table>"""


def test_batch_records_unmapped_names_and_applies_once(spark, tmp_path):
    root = str(tmp_path / "warehouse")
    seed = spark.createDataFrame([(1, "Gamma", "NR", False)], "seed_pos long, state_name string, region_code string, is_ut boolean")
    aliases = spark.createDataFrame([], "source string, alias string, canonical string")
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    report_stream.initialize(spark, root, spark.createDataFrame([], schemas.STATE_STAGING), seed)
    files = spark.createDataFrame([("landing/psp/grid-a/2024-2025/January 2025/01.01.25_NLDC_PSP.xls", dt.datetime(2025, 1, 2),
                                    len(PAGE), bytearray(PAGE))], schemas.LANDED_FILES)
    for _ in range(2):
        report_stream.process_batch(spark, root, files, 0, aliases, seed)
    assert [tuple(r) for r in spark.read.parquet(f"{root}/unmapped/batch_id=0").collect()] == [("Unheard Of", 1)]
    assert [(r["report_date"], r["energy_met_mu"]) for r in report_stream.read_fact(spark, root).collect()] == [(dt.date(2025, 1, 1), 30)]
