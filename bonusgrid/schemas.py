"""Explicit schemas of every table the jobs read or write.

Nothing is inferred: sources are read with these schemas, so a changed
upstream type fails loudly instead of silently re-typing a column.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, B, DT, TS = StringType(), LongType(), DoubleType(), BooleanType(), DateType(), TimestampType()

FEED_FILES = _schema(
    ("file_id", L), ("delivery_id", L), ("archive", S), ("member", S), ("delivered_at", TS), ("header", S),
)
FEED_LINES = _schema(("file_id", L), ("line_no", L), ("text", S))
AREA_PLACES = _schema(("zip", S), ("city", S), ("area_collection", S), ("area_type", S))
AREA_COLLECTIONS = _schema(
    ("area_collection", S), ("type", S), ("available_bonus_from", DT), ("available_bonus_until", DT),
)
TARIFFS = _schema(
    ("pid", S), ("tariff_name", S), ("type", S), ("area_collection", S), ("tac_id", S),
    ("basicrate", D), ("basicrate_margin", D), ("kwhrate", D), ("kwhrate_margin", D),
    ("consumption_from", L), ("consumption_until", L),
    ("available_bonus_from", DT), ("available_bonus_until", DT),
)
CALCULATIONS = _schema(
    ("bonuscalculation1_id", L), ("bonuscampaign_id", L), ("marketdata_ending", S),
    ("handle_area_types_diff", B), ("product_ext_name", S), ("costmodelinternal_name", S),
    ("costmodelprovision_name", S), ("suffix", S),
)
MARKET_RULES = _schema(
    ("bonuscalculation1_id", L), ("consumption_from", L), ("consumption_until", L), ("area_type", S),
    ("abssteps", D), ("max_bonus_sum_percentage", D), ("max_bonus_sum_abs", D), ("max_bonus_nc_abs", D),
    ("max_bonus_nc_percentage", D), ("min_bonus_ib_abs", D), ("max_bonus_ib_abs", D),
    ("lowest_rank", L), ("highest_rank", L), ("maxamortisation", D),
)
COST_INTERNAL = _schema(
    ("costmodelinternal_name", S), ("costmodelinternal_oneoff", D), ("costmodelinternal_pa", D),
    ("costmodelinternal_bonus_validfrom", DT), ("costmodelinternal_bonus_validuntil", DT),
)
COST_PROVISION = _schema(
    ("costmodelprovision_name", S), ("consumption_from", L), ("consumption_until", L),
    ("costmodelprovision_oneoff", D), ("costmodelprovision_pa", D),
    ("costmodelprovision_bonus_validfrom", DT), ("costmodelprovision_bonus_validuntil", DT),
)
CAMPAIGNS = _schema(("bonuscampaign_id", L), ("suffix", S), ("exportdefinitions_name", S))
RECIPIENTS = _schema(("suffix", S), ("email_canonical", S))
BONUS_RESULTS = _schema(
    ("pid", S), ("zip", S), ("city", S), ("consumption_from", L), ("consumption_until", L),
    ("nc", D), ("ib", D), ("bonuscampaign_id", L), ("bonuscalculation1_id", L), ("date_calculated", DT),
)

TABLE_SCHEMAS = {
    "feed_files": FEED_FILES,
    "feed_lines": FEED_LINES,
    "area_places": AREA_PLACES,
    "area_collections": AREA_COLLECTIONS,
    "tariffs": TARIFFS,
    "calculations": CALCULATIONS,
    "market_rules": MARKET_RULES,
    "cost_internal": COST_INTERNAL,
    "cost_provision": COST_PROVISION,
    "campaigns": CAMPAIGNS,
    "recipients": RECIPIENTS,
    "bonus_history": BONUS_RESULTS,
}

# The 17 columns of a stored market snapshot, in order, plus its partition keys.
SNAPSHOT = _schema(
    ("feed", S), ("snapshot_date", DT),
    ("date", S), ("type", S), ("targetGroup", S), ("pricesNet", B), ("consumption", L), ("zip", S),
    ("city", S), ("households", L), ("rank", L), ("provider", S), ("tariffName", S), ("priceSumNet", D),
    ("basicRate", D), ("kwhSum", D), ("NCbonus", D), ("Ibonus", D), ("kwhRate", D),
)
SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOT.fields]

# The 14 typed fields of one parsed feed line.
LINE_FIELDS = _schema(
    ("file_id", L), ("line_no", L), ("consumption", L), ("zip", S), ("city", S), ("households", L),
    ("rank", L), ("provider", S), ("tariffName", S), ("priceSumNet", D), ("basicRate", D), ("kwhSum", D),
    ("NCbonus", D), ("Ibonus", D), ("kwhRate", D), ("date", S),
)
LINE_FIELD_COLUMNS = [f.name for f in LINE_FIELDS.fields]

# A feed line after parsing: ``reason`` and ``text`` only where it is malformed.
PARSED_LINES = StructType(list(LINE_FIELDS.fields) + list(_schema(("text", S), ("blank", B), ("reason", S))))

REJECTS = _schema(("file_id", L), ("member", S), ("line_no", L), ("reason", S), ("text", S))

BILLING = _schema(("inserted", TS), ("department_responsible", S), ("billing_name", S), ("amount", L))

FAILURES = _schema(("bonuscalculation1_id", L), ("as_of", DT), ("reason", S))

RESULT_COLUMNS = [f.name for f in BONUS_RESULTS.fields]

BUNDLES = _schema(
    ("bonuscampaign_id", L), ("path", S), ("members", ArrayType(S)), ("rows", L), ("size_bytes", L),
)

# Stored forms: the version columns a store keeps beside the data.
SNAPSHOT_STORED = StructType(list(SNAPSHOT.fields) + [StructField("delivery_id", L, True)])
QUARANTINE_STORED = StructType(list(REJECTS.fields) + list(_schema(("feed", S), ("snapshot_date", DT), ("delivery_id", L))))
ARRIVALS = _schema(
    ("delivery_id", L), ("feed", S), ("snapshot_date", DT), ("delivered_at", TS), ("members", L), ("lines", L), ("run", L),
)
FAILURES_STORED = _schema(("bonuscalculation1_id", L), ("as_of", DT), ("reason", S), ("run", L))
