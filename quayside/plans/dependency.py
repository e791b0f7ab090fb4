"""Import dependency reports based on the focus supplier's share of each product's imports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.defaults import MEDIUM_RISK_PCT
from quayside.functions import display
from quayside.functions.codes import format_hs6
from quayside.functions.directions import has_direction, is_export, is_import
from quayside.functions.measures import (
    to_millions,
    zero_if_null,
    percent,
    percent_or_zero,
    risk_band,
    total,
)
from quayside.operators.aggregates import VALUE, earliest_labels, focus_share, sum_by
from quayside.operators.filters import (
    filter_imports,
    drop_null_keys,
    latest_month,
    traded_months,
    trailing_months,
)
from quayside.operators.lookups import product_catalog
from quayside.operators.ranking import top_k
from quayside.operators.series import fill_months
from quayside.schemas import TOTAL_TYPE
from quayside.storage import checkpointed

SHARE_COLUMNS = ("total_kusd", "focus_kusd", "focus_pct")


def product_scorecard(
    fact: DataFrame, groups: DataFrame, months: int = 12
) -> DataFrame:
    """Return recent trade totals, focus share and risk band per tracked product ever imported.

    The window starts ``months - 1`` months before the latest import and has no upper bound. Amounts
    are read only within the window; earlier history is scanned for codes and dates only.
    """
    imports = drop_null_keys(filter_imports(traded_months(fact)), "hs6")
    last_imports = (
        imports.groupBy("hs6").agg(F.max("trade_date").alias("trade_date")).dropna()
    )
    recent_totals = (
        trailing_months(fact.filter(has_direction()), months, anchor=last_imports)
        .groupBy("hs6")
        .agg(
            total(VALUE, is_import()).alias("import_kusd"),
            total(VALUE, is_import() & F.col("is_focus")).alias("focus_kusd"),
            total(VALUE, is_export()).alias("export_kusd"),
        )
    )
    return (
        product_catalog(groups)
        .join(last_imports, "hs6", "left_semi")
        .join(recent_totals, "hs6", "left")
        .select(
            "ord",
            "hs6",
            format_hs6("hs6").alias("hs_code"),
            display.short_category("category").alias("category"),
            "tw_name",
            to_millions(zero_if_null("import_kusd")).alias("import_12m_usd_m"),
            percent_or_zero("focus_kusd", "import_kusd").alias("focus_pct_12m"),
            to_millions(zero_if_null("export_kusd")).alias("export_12m_usd_m"),
        )
        .withColumn("risk_band", risk_band("focus_pct_12m"))
    )


def scorecard_display(scorecard: DataFrame) -> DataFrame:
    """Format the scorecard for display."""
    return scorecard.select(
        "ord",
        "category",
        "hs_code",
        "tw_name",
        display.format_with_commas("import_12m_usd_m", 1).alias("import_text"),
        display.format_percent("focus_pct_12m").alias("focus_text"),
        display.format_with_commas("export_12m_usd_m", 1).alias("export_text"),
        "risk_band",
    )


def dependency_by_product(fact: DataFrame) -> DataFrame:
    """Return the all-time focus share and earliest labels per code with nonzero total imports."""
    totals = (
        filter_imports(fact)
        .groupBy("hs6", "en_name", "category", "is_focus")
        .agg(total(VALUE).alias(VALUE), F.min("trade_date").alias("trade_date"))
    )
    shares = focus_share(
        totals, "hs6", also=[earliest_labels("en_name", "category").alias("first")]
    )
    return shares.dropna(subset="focus_pct").select(
        "hs6", "first.en_name", "first.category", *SHARE_COLUMNS
    )


def dependency_trend(fact: DataFrame, count: int = 4) -> DataFrame:
    """Return the monthly focus share and earliest name of the top ``count`` imported products."""
    totals = sum_by(
        drop_null_keys(filter_imports(fact), "hs6"),
        "trade_date",
        "hs6",
        "en_name",
        "is_focus",
    )
    products = totals.groupBy("hs6").agg(
        total(VALUE).alias(VALUE),
        earliest_labels("en_name")["en_name"].alias("en_name"),
    )
    top_products = F.broadcast(top_k(products, "hs6", count).select("hs6", "en_name"))
    shares = focus_share(
        totals.drop("en_name").join(top_products, "hs6"), "trade_date", "hs6", "en_name"
    )
    return shares.dropna(subset="focus_pct")


def rolling_dependency(fact: DataFrame, months: int = 12) -> DataFrame:
    """Compute the rolling focus share and risk band per month since each product's first import."""
    product_window = Window.partitionBy("hs6").orderBy("trade_date")
    rolling_window = product_window.rowsBetween(1 - months, 0)
    monthly = focus_share(filter_imports(fact), "hs6", "trade_date").drop("focus_pct")
    return (
        fill_months(monthly, "hs6", through=latest_month(filter_imports(fact)))
        .select(
            "hs6",
            "trade_date",
            F.sum("total_kusd")
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("total_12m_kusd"),
            F.sum("focus_kusd")
            .over(rolling_window)
            .cast(TOTAL_TYPE)
            .alias("focus_12m_kusd"),
        )
        .withColumn("focus_pct", percent_or_zero("focus_12m_kusd", "total_12m_kusd"))
        .withColumn("risk_band", risk_band("focus_pct"))
        .withColumn("previous_band", F.lag("risk_band").over(product_window))
    )


def alternative_suppliers(
    fact: DataFrame,
    count: int = 5,
    months: int = 12,
    risk_threshold_pct: float = MEDIUM_RISK_PCT,
) -> DataFrame:
    """Compare the top alternative suppliers of each at-risk product with the focus supplier."""
    recent_imports = trailing_months(filter_imports(fact), months)
    totals = checkpointed(sum_by(recent_imports, "hs6", "is_focus", "country"))
    at_risk = focus_share(totals, "hs6").filter(
        percent_or_zero("focus_kusd", "total_kusd") >= risk_threshold_pct
    )
    alternatives = totals.filter(~F.col("is_focus") & (F.col(VALUE) > 0))
    return (
        top_k(alternatives, "country", count, within=["hs6"])
        .join(at_risk, "hs6")
        .select(
            "hs6",
            "country",
            F.col("rank").alias("supplier_rank"),
            VALUE,
            percent(VALUE, "focus_kusd").alias("cover_pct"),
        )
    )
