"""The nightly run: its findings equal those of one pass over all records, however the files arrive."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from trafficlens import tables
from trafficlens.operators import analysis, people
from trafficlens.operators.normalize import normalize_traffic
from trafficlens.schema import LOADER_NAMES
from trafficlens.sources.csv_exports import parse_exports
from trafficlens.streaming import nightly_reports as nightly
from trafficlens.streaming.daily_usage import rejected_files, undated_records

# Made-up export files: a device with a name on some rows, elevated risk, a broken date, an unknown column.
HEADER = "date,time,srcname,mastersrcmac,app,apprisk,duration\n"


def _risky(name: str, device: str, first: int, n: int) -> str:
    return "".join(f"2026-03-02,20:00:{k:02d},{name},{device},DNS,elevated,1\n" for k in range(first, first + n))


def _add(spark, table, **files):
    nightly.add_new_files(spark.createDataFrame([(f"{name}.csv", text) for name, text in files.items()], "file_name string, content string"), table)
    nightly.write_findings(spark, table)
    found = {(r.user, r.category): r.measure for r in nightly.findings_now(spark, table).collect()}
    reports = {r.user: r.report for r in nightly.reports_now(spark, table).collect()}
    assert set(reports) == {user for user, _ in found}
    return found, reports


def test_a_late_file_moves_findings_and_withdraws_reports(spark, scratch_dir):
    limit = int(next(t for c, t, _ in analysis.INSIGHT_RULES if c == "security_risk"))
    unnamed = HEADER + _risky("", "02:AA", 0, limit)
    found, reports = _add(spark, scratch_dir, one=unnamed, two=HEADER + _risky("anna", "02:aa", 40, 1) + "2026-02-30,10:00:00,anna,,x,,1\n,,anna,,x,,1\n", bad="date,vd\n1,2\n")
    assert found == {("ANNA", "security_risk"): limit + 1}
    assert reports["ANNA"].startswith("# Raport użytkownika ANNA\n\n") and reports["ANNA"].endswith("Dane do: 2026-03-02")
    # The same content under another name changes nothing.
    assert _add(spark, scratch_dir, again=unnamed) == (found, reports)
    # More rows name another owner of the device: the rows without a name, and the report, go over to them.
    found, reports = _add(spark, scratch_dir, late=HEADER + _risky("Ewa", "02:aa", 50, 2))
    assert found == {("EWA", "security_risk"): limit + 2}
    assert sorted((r.reason, r.copies) for r in undated_records(spark, scratch_dir).collect()) == [("missing", 1), ("unparseable", 1)]
    assert [r.source_file for r in rejected_files(spark, scratch_dir).collect()] == ["bad.csv"]


@pytest.mark.parametrize("cuts", [[], ["2026-03-10", "2026-03-20"]])
def test_findings_equal_one_pass_over_all_records(spark, sf0001, scratch_dir, cuts):
    files = tables.read_table(spark, sf0001, "log_files")
    for low, high in zip([None, *cuts], [*cuts, None]):
        part = files.where(F.lit(low is None) | (F.col("received_at") >= F.lit(low))).where(F.lit(high is None) | (F.col("received_at") < F.lit(high)))
        nightly.add_new_files(part, os.path.join(scratch_dir, "table"))
    nightly.write_findings(spark, os.path.join(scratch_dir, "table"))
    in_file = parse_exports(files)[0].groupBy("source_file", *LOADER_NAMES).count()
    most = in_file.groupBy(*LOADER_NAMES).agg(F.max("count").cast("int").alias("n"))
    rows = normalize_traffic(most.withColumn("_", F.explode(F.array_repeat(F.lit(0), F.col("n"))))).where("ts IS NOT NULL")
    rows = people.resolve_users(rows).withColumn("srcname", F.col("user")).drop("user", "user_from")
    expected = analysis.derive_insights(rows).collect()
    assert expected and sorted(map(tuple, nightly.findings_now(spark, os.path.join(scratch_dir, "table")).collect())) == sorted(map(tuple, expected))
