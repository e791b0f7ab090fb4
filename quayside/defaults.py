"""Labels and default parameters. Reports take these as arguments to support other products."""

# Values of the ``direction`` column.
IMPORT = "I"
EXPORT = "E"
UNKNOWN_DIRECTION = "?"

# Placeholder for a partner or category missing from the source.
UNKNOWN = "Unknown"

# Name variants of the supplier whose share of monthly imports is measured.
FOCUS_LABELS = ("中國大陸", "中国大陆", "China", "CHN")

# HS codes for lithium-ion accumulators (850760) and accumulator parts (850790).
FINISHED_GOODS_CODE = "850760"
BATTERY_CODES = ("850760", "850790")

# Risk thresholds for the focus supplier's share: 40.0% and 70.0% after rounding to one decimal.
MEDIUM_RISK_PCT = 39.95
HIGH_RISK_PCT = 69.95

# Labels for partners not listed individually in the monthly and annual reports.
MONTHLY_OTHERS = "其他"
ANNUAL_OTHERS = "Others"

# HS heading analyzed in the annual reports: electric accumulators.
HEADING = "8507"

# Supplier always shown in annual reports: its English name and a keyword from its original name.
WATCHED_PARTNER = "Taiwan"
WATCHED_KEYWORD = "Тайвань"

# Names used in the monthly data for the annual data's reporting country and two transit countries.
IMPORTER_NAME = "烏克蘭"
MIRROR_FLOWS = {"direct": IMPORTER_NAME, "poland": "波蘭", "czech": "捷克"}
THIRD_COUNTRIES = (MIRROR_FLOWS["poland"], MIRROR_FLOWS["czech"])
