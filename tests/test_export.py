import io
import zipfile

import pytest

from bonusgrid.plans import export as X
from bonusgrid.sources.tables import load_tables


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_csv_lines_and_bundles_round_trip(spark, small, tmp_path, scheme):
    t = load_tables(spark, small)
    rows = X.export_rows(t.bonus_history, t.tariffs, t.campaigns)
    lines = X.export_csv_lines(rows)
    # Campaign -1 has results, but none that match a tariff.
    campaigns = X.latest_dates(t.bonus_history, ["bonuscampaign_id"]).unionByName(
        spark.sql("SELECT -1L AS bonuscampaign_id, DATE'2026-10-01' AS date_calculated"))
    bundles = X.write_bundles(lines, campaigns, f"{scheme}{tmp_path}").collect()
    assert len(bundles) == campaigns.count()
    assert [(b.members, b.rows) for b in bundles if b.bonuscampaign_id == -1] == [([], 0)]
    for b in bundles:
        with open(tmp_path / b.path, "rb") as fh:
            data = fh.read()
        assert len(data) == b.size_bytes
        zf = zipfile.ZipFile(io.BytesIO(data))
        assert sorted(zf.namelist()) == list(b.members)
        total = 0
        for member in b.members:
            text = zf.read(member).decode("cp1252").split("\n")[:-1]
            assert text[0] == ";".join(X.EXPORT_NAMES)
            expected = sorted(r.text for r in lines.where(
                (lines.bonuscampaign_id == b.bonuscampaign_id) & (lines.file_name == member) & ~lines.is_header
            ).collect())
            assert sorted(text[1:]) == expected
            total += len(text) - 1
        assert total == b.rows


def test_decimal_fields_use_comma_and_no_exponent(spark, small):
    t = load_tables(spark, small)
    lines = X.export_csv_lines(X.export_rows(t.bonus_history, t.tariffs, t.campaigns))
    for r in lines.where("NOT is_header").limit(200).collect():
        fields = r.text.split(";")
        assert len(fields) == 16
        assert "E" not in fields[8] and "." not in fields[8]
        assert fields[9] == "" and fields[12] == ""


def test_manifest_attach_threshold(spark):
    bundles = spark.createDataFrame([(1, "a", [], 0, 10485759), (2, "b", [], 0, 10485760)],
                                    "bonuscampaign_id long, path string, members array<string>, rows long, size_bytes long")
    campaigns = spark.createDataFrame([(1, "S1", "Herbst"), (2, "S2", "Winter")],
                                      "bonuscampaign_id long, suffix string, exportdefinitions_name string")
    # Made-up addresses for the test.
    recipients = spark.createDataFrame([("S1", "b@x.example"), ("S1", "B@x.example"), ("S1", None)],
                                       "suffix string, email_canonical string")
    got = {r.bonuscampaign_id: r for r in X.delivery_manifest(bundles, campaigns, recipients).collect()}
    assert got[1].attach is True and got[2].attach is False
    assert got[1].recipients == "B@x.example, b@x.example" and got[2].recipients == ""
    assert got[1].subject == "Bonusexport 'Herbst' ist fertig gestellt"
