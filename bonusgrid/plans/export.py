"""Export: each campaign's newest results as German CSV files and a ZIP bundle.

Rows come from the results of a campaign's newest calculation date, joined to
the tariffs on ``pid`` alone (a repeated pid fans out, as the export has always
done). Each row goes to the electricity file, the gas file, both or neither,
by the tariff's commodity text. Files are Windows-1252, ``;``-separated with a
decimal comma. A file holding a character the code page cannot encode is not
written; ``unencodable_export_values`` says which cells block it.

Rendering is JVM-side; only writing the bytes of a campaign's files and
archive runs in Python, streamed one campaign per task from rows sorted
within the partition, so memory holds one batch, never a whole file.
"""

from __future__ import annotations

import zipfile

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bonusgrid.functions import text as T
from bonusgrid.functions.rounding import nan_to_null
from bonusgrid.operators.joins import checked_broadcast
from bonusgrid.schemas import BUNDLES
from bonusgrid.session import open_output

DEFAULT_FILE_PREFIX = "BONUS"
DEFAULT_COMPANY_CODE = "VG01"
# Archives strictly below this size are attached to the notification mail.
ATTACHMENT_LIMIT_BYTES = 10 * 1024 * 1024

# Export columns in file order: (header name, kind).
EXPORT_COLUMNS = [
    ("PLZ", "text"), ("ORT", "text"), ("Sparte", "text"), ("RECHNUNGSBZEICHNUNG", "text"),
    ("INTERNE_PRODUKTNUMMER", "text"), ("PREIS_GUELTIG_AB", "text"), ("Stufe ab", "int"), ("Stufe bis", "int"),
    ("Arbeitspreis HT", "double"), ("ARBEITSPREIS_NT_NETTO", "text"), ("Grundpreis", "double"),
    ("Jahresbonus", "double"), ("FREIMENGE_EINMALIG", "text"), ("VERTRIEBSGESELLSCHAFT", "text"),
    ("SOFORTBONUS", "double"), ("AGB", "text"),
]
EXPORT_NAMES = [n for n, _ in EXPORT_COLUMNS]
TEXT_COLUMNS = [n for n, k in EXPORT_COLUMNS if k == "text"]

# Commodity token in Sparte -> file code.
FILE_CODES = [("Strom", "EPS"), ("Gas", "EPE")]


def latest_dates(history: DataFrame, keys: list[str]) -> DataFrame:
    return history.where(F.col("date_calculated").isNotNull()).groupBy(*keys).agg(
        F.max("date_calculated").alias("date_calculated")
    )


def latest_results(history: DataFrame, bonuscampaign_id: int | None = None) -> DataFrame:
    """Rows of each campaign's newest calculation date, repeats kept."""
    if bonuscampaign_id is not None:
        history = history.where(F.col("bonuscampaign_id") == F.lit(bonuscampaign_id))
    newest = checked_broadcast(latest_dates(history, ["bonuscampaign_id"]))
    return history.join(newest, ["bonuscampaign_id", "date_calculated"], "left_semi").select(*history.columns)


def latest_results_per_calculation(history: DataFrame) -> DataFrame:
    """Rows of each calculation's own newest date."""
    newest = checked_broadcast(latest_dates(history, ["bonuscalculation1_id"]))
    return history.join(newest, ["bonuscalculation1_id", "date_calculated"], "left_semi").select(*history.columns)


def latest_calculation_date(history: DataFrame) -> DataFrame:
    """Per campaign: newest date, calculations with rows then, and row count."""
    latest = latest_results(history)
    return latest.groupBy("bonuscampaign_id").agg(
        F.max("date_calculated").alias("date_calculated"),
        F.count_distinct("bonuscalculation1_id").alias("calculations"),
        F.count(F.lit(1)).alias("rows"),
    )


def result_changes(history: DataFrame) -> DataFrame:
    """Bonus changes of each calculation between its two newest dates."""
    dates = history.select("bonuscalculation1_id", "date_calculated").where(
        F.col("date_calculated").isNotNull()).distinct()
    ranked = dates.withColumn(
        "__r", F.dense_rank().over(Window.partitionBy("bonuscalculation1_id").orderBy(F.col("date_calculated").desc()))
    ).where(F.col("__r") <= 2)
    two = ranked.groupBy("bonuscalculation1_id").agg(F.max("__r").alias("__n"))
    ranked = ranked.join(two.where(F.col("__n") == 2), "bonuscalculation1_id", "left_semi")
    key = ["bonuscalculation1_id", "pid", "zip", "city", "consumption_from"]
    tagged = history.join(checked_broadcast(ranked), ["bonuscalculation1_id", "date_calculated"])
    clean = tagged.withColumns({"nc": nan_to_null(F.col("nc")), "ib": nan_to_null(F.col("ib"))})
    picked = clean.groupBy(*key, "__r").agg(F.max(F.struct("consumption_until", "nc", "ib")).alias("__v"))
    new = picked.where(F.col("__r") == 1).select(*key, F.col("__v.nc").alias("new_nc"), F.col("__v.ib").alias("new_ib"),
                                                 F.lit(True).alias("__in_new"))
    old = picked.where(F.col("__r") == 2).select(*key, F.col("__v.nc").alias("old_nc"), F.col("__v.ib").alias("old_ib"),
                                                 F.lit(True).alias("__in_old"))
    both = _full_outer_null_safe(old, new, key)
    change = (
        F.when(F.col("__in_old").isNull(), F.lit("added"))
        .when(F.col("__in_new").isNull(), F.lit("removed"))
        .when(~F.col("old_nc").eqNullSafe(F.col("new_nc")) | ~F.col("old_ib").eqNullSafe(F.col("new_ib")), F.lit("changed"))
    )
    return both.select(*key, change.alias("change"), "old_nc", "old_ib", "new_nc", "new_ib").where(
        F.col("change").isNotNull()
    )


def _full_outer_null_safe(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = F.lit(True)
    for k in keys:
        cond = cond & left[k].eqNullSafe(r[f"__r_{k}"])
    joined = left.join(r, cond, "full_outer")
    return joined.select(
        *[F.when(F.col("__in_old").isNotNull(), F.col(k)).otherwise(F.col(f"__r_{k}")).alias(k) for k in keys],
        *[c for c in joined.columns if c not in keys and not c.startswith("__r_")],
    )


def recipients_per_department(recipients: DataFrame) -> DataFrame:
    """Per department: its addresses sorted by binary order and joined with ', '."""
    grouped = recipients.where(F.col("suffix").isNotNull()).groupBy("suffix").agg(
        F.array_sort(F.collect_list("email_canonical")).alias("__a")
    )
    return grouped.select("suffix", F.array_join("__a", ", ").alias("addresses"), F.size("__a").cast("bigint").alias("count"))


def export_rows(history: DataFrame, tariffs: DataFrame, campaigns: DataFrame,
                file_prefix: str = DEFAULT_FILE_PREFIX, company_code: str = DEFAULT_COMPANY_CODE) -> DataFrame:
    """The 16 export columns per result row and target file of every campaign."""
    latest = latest_results(history).join(checked_broadcast(campaigns.select("bonuscampaign_id")),
                                           "bonuscampaign_id", "left_semi")
    t = checked_broadcast(tariffs.select(
        "pid", F.col("type").alias("__type"), "tariff_name", "available_bonus_from", "kwhrate", "basicrate", "tac_id"
    ))
    rows = latest.join(t, "pid")
    cols = {
        "PLZ": F.col("zip"), "ORT": F.col("city"), "Sparte": F.col("__type"),
        "RECHNUNGSBZEICHNUNG": F.col("tariff_name"), "INTERNE_PRODUKTNUMMER": F.col("pid"),
        "PREIS_GUELTIG_AB": F.date_format("available_bonus_from", "dd.MM.yyyy"),
        "Stufe ab": F.col("consumption_from"), "Stufe bis": F.col("consumption_until"),
        "Arbeitspreis HT": F.col("kwhrate"), "ARBEITSPREIS_NT_NETTO": F.lit(None).cast("string"),
        "Grundpreis": F.col("basicrate"), "Jahresbonus": F.col("nc"),
        "FREIMENGE_EINMALIG": F.lit(None).cast("string"), "VERTRIEBSGESELLSCHAFT": F.lit(company_code),
        "SOFORTBONUS": F.col("ib"), "AGB": F.col("tac_id"),
    }
    codes = F.filter(
        F.array(*[F.when(F.col("__type").contains(token), F.lit(code)) for token, code in FILE_CODES]),
        lambda c: c.isNotNull(),
    )
    name = F.concat(
        F.lit(file_prefix + "_"), F.col("__code"), F.lit("_"), F.date_format("date_calculated", "yyyy"),
        F.lit("_öko_online_"), F.date_format("date_calculated", "ddMMyyyy"), F.lit(".csv"),
    )
    exploded = rows.select("*", F.explode(codes).alias("__code"))
    return exploded.select(
        "bonuscampaign_id", "date_calculated", name.alias("file_name"),
        *[cols[n].alias(n) for n in EXPORT_NAMES],
    )


DOUBLE_COLUMNS = [n for n, kind in EXPORT_COLUMNS if kind == "double"]


def _render(name: str, kind: str):
    c = F.col(f"`{name}`")
    if kind == "int":
        return F.coalesce(c.cast("string"), F.lit(""))
    if kind == "double":
        return F.coalesce(F.col("__numbers")[DOUBLE_COLUMNS.index(name)], F.lit(""))
    return T.csv_field(c)


def blocked_files(rows: DataFrame) -> DataFrame:
    """Files that hold at least one character outside Windows-1252."""
    bad = F.lit(False)
    for n in TEXT_COLUMNS:
        bad = bad | F.coalesce(T.outside_cp1252(F.col(f"`{n}`")), F.lit(False))
    return rows.where(bad).select("bonuscampaign_id", "file_name").distinct()


def export_csv_lines(rows: DataFrame) -> DataFrame:
    """Header and data lines of every writable export file."""
    writable = rows.join(checked_broadcast(blocked_files(rows)), ["bonuscampaign_id", "file_name"], "left_anti")
    # One expression formats all numbers of a row.
    numbers = F.transform(F.array(*[F.col(f"`{n}`") for n in DOUBLE_COLUMNS]), T.decimal_comma)
    data = writable.withColumn("__numbers", numbers).select(
        "bonuscampaign_id", "file_name", F.lit(False).alias("is_header"),
        F.concat_ws(";", *[_render(n, k) for n, k in EXPORT_COLUMNS]).alias("text"),
    )
    headers = writable.select("bonuscampaign_id", "file_name").distinct().select(
        "bonuscampaign_id", "file_name", F.lit(True).alias("is_header"), F.lit(";".join(EXPORT_NAMES)).alias("text")
    )
    return headers.unionByName(data)


def unencodable_export_values(rows: DataFrame) -> DataFrame:
    """Cells that block a file: text with a character outside Windows-1252."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(n).alias("column"), F.col(f"`{n}`").alias("value")) for n in TEXT_COLUMNS
    ]))
    cells = rows.select("bonuscampaign_id", "file_name", pairs.alias("__c")).select(
        "bonuscampaign_id", "file_name", "__c.column", "__c.value"
    )
    return cells.where(F.col("value").isNotNull() & T.outside_cp1252(F.col("value"))).groupBy(
        "bonuscampaign_id", "file_name", "column", "value"
    ).agg(F.count(F.lit(1)).alias("rows"))


def bundle_path(campaign: Column, date: Column):
    return F.concat(F.lit("KampagnenID_"), campaign.cast("string"), F.lit("/Bonustabellen_"),
                    F.date_format(date, "yyyyMMdd"), F.lit(".zip"))


def write_bundles(lines: DataFrame, campaigns: DataFrame, out_root: str) -> DataFrame:
    """Write every campaign's CSV files (Windows-1252) and ZIP archive below
    ``out_root``; return one row per campaign of ``campaigns`` (its id and newest
    ``date_calculated``): archive path, member names, data lines and size in bytes.

    Lines are shuffled by campaign and sorted within partitions (file, header
    first); each task streams its campaigns into their files and archives, so
    memory holds one batch. A campaign whose files are all empty or blocked still
    gets an archive.
    """
    markers = campaigns.select(
        "bonuscampaign_id", F.lit(None).cast("string").alias("file_name"),
        F.lit(None).cast("boolean").alias("is_header"), F.lit(None).cast("string").alias("text"),
    )
    work = lines.unionByName(markers).join(checked_broadcast(campaigns), "bonuscampaign_id").withColumn(
        "path", bundle_path(F.col("bonuscampaign_id"), F.col("date_calculated"))
    ).select("bonuscampaign_id", "path", "file_name", "is_header", "text")
    ordered = work.repartition("bonuscampaign_id").sortWithinPartitions(
        "bonuscampaign_id", F.col("file_name").asc_nulls_first(), F.col("is_header").desc()
    )

    def write_partition(batches):
        bundle = None
        for batch in batches:
            runs = (batch["bonuscampaign_id"] != batch["bonuscampaign_id"].shift()) | (
                batch["file_name"].fillna("") != batch["file_name"].shift().fillna(""))
            for _, part in batch.groupby(runs.cumsum()):
                first = part.iloc[0]
                if bundle is None or bundle.campaign != first["bonuscampaign_id"]:
                    if bundle is not None:
                        yield bundle.closed()
                    bundle = _Bundle(out_root, first["bonuscampaign_id"], first["path"])
                if isinstance(first["file_name"], str):
                    bundle.add(first["file_name"], part)
        if bundle is not None:
            yield bundle.closed()

    return ordered.mapInPandas(write_partition, BUNDLES)


class _Bundle:
    """A campaign's archive and loose files while they are written."""

    def __init__(self, root: str, campaign: int, path: str):
        self.root, self.campaign, self.path = root, campaign, path
        self.members, self.rows, self.open_files = [], 0, []
        self.stream = open_output(root, path)
        self.archive = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_DEFLATED)

    def add(self, member: str, lines: pd.DataFrame) -> None:
        """Appends lines to a member and to the loose file of the same name."""
        if self.members[-1:] != [member]:
            self._close_member()
            folder = self.path.rsplit("/", 1)[0]
            self.open_files = [self.archive.open(member, "w"), open_output(self.root, f"{folder}/{member}")]
            self.members.append(member)
        data = "".join(text + "\n" for text in lines["text"]).encode("cp1252")
        for file in self.open_files:
            file.write(data)
        self.rows += int((~lines["is_header"].astype(bool)).sum())

    def _close_member(self) -> None:
        for file in self.open_files:
            file.close()
        self.open_files = []

    def closed(self) -> pd.DataFrame:
        self._close_member()
        self.archive.close()
        size = self.stream.tell()
        self.stream.close()
        return pd.DataFrame({"bonuscampaign_id": [self.campaign], "path": [self.path],
                             "members": [sorted(self.members)], "rows": [self.rows], "size_bytes": [size]})


def delivery_manifest(bundles: DataFrame, campaigns: DataFrame, recipients: DataFrame) -> DataFrame:
    """Per bundle: recipients of the campaign's department, subject, attachable."""
    people = recipients_per_department(recipients)
    camp = campaigns.join(people, "suffix", "left")
    out = bundles.join(checked_broadcast(camp), "bonuscampaign_id", "left")
    return out.select(
        "bonuscampaign_id", F.coalesce("addresses", F.lit("")).alias("recipients"),
        F.concat(F.lit("Bonusexport '"), F.col("exportdefinitions_name"), F.lit("' ist fertig gestellt")).alias("subject"),
        (F.col("size_bytes") < F.lit(ATTACHMENT_LIMIT_BYTES)).alias("attach"),
    )


# Reference SQL (DuckDB) of the result-history queries.
_HISTORY = """(SELECT pid, zip, city, consumption_from, consumption_until,
  CASE WHEN isnan(nc) THEN NULL ELSE nc END AS nc, CASE WHEN isnan(ib) THEN NULL ELSE ib END AS ib,
  bonuscampaign_id, bonuscalculation1_id, date_calculated FROM bonus_history)"""

LATEST_RESULTS_SQL = f"""
SELECT h.* FROM {_HISTORY} h JOIN (
  SELECT bonuscampaign_id, max(date_calculated) AS d FROM bonus_history GROUP BY bonuscampaign_id
) m ON h.bonuscampaign_id = m.bonuscampaign_id AND h.date_calculated = m.d
"""

LATEST_RESULTS_PER_CALCULATION_SQL = f"""
SELECT h.* FROM {_HISTORY} h JOIN (
  SELECT bonuscalculation1_id, max(date_calculated) AS d FROM bonus_history GROUP BY bonuscalculation1_id
) m ON h.bonuscalculation1_id = m.bonuscalculation1_id AND h.date_calculated = m.d
"""

LATEST_CALCULATION_DATE_SQL = """
SELECT h.bonuscampaign_id, max(h.date_calculated) AS date_calculated,
  count(DISTINCT h.bonuscalculation1_id) AS calculations, count(*) AS rows
FROM bonus_history h JOIN (
  SELECT bonuscampaign_id, max(date_calculated) AS d FROM bonus_history GROUP BY bonuscampaign_id
) m ON h.bonuscampaign_id = m.bonuscampaign_id AND h.date_calculated = m.d
GROUP BY h.bonuscampaign_id
"""

RECIPIENTS_PER_DEPARTMENT_SQL = """
SELECT suffix, coalesce(string_agg(email_canonical, ', ' ORDER BY email_canonical), '') AS addresses,
  count(email_canonical) AS count
FROM recipients WHERE suffix IS NOT NULL GROUP BY suffix
"""
