"""Detect fee, voucher and adjustment codes that are misclassified as products."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.labels import first_matching_label
from tillhouse.functions.money import cast_decimals_to_double, ratio, sum_or_zero
from tillhouse.operators.joins import join_null_safe
from tillhouse.products.catalogue import most_frequent_name
from tillhouse.products.silver import units
from tillhouse.sources.scratch import materialize

# Keyword regexes by non-product kind, matched against a code and its most frequent description.
NON_PRODUCT_KEYWORDS = {
    "voucher": "voucher|coupon|gift ?card|prepaid|discount",
    "adjustment": "adjust(?:ment)?|debt|writ(?:e|ten)[ -]off|correction|manual|refund|samples?",
    "fee": "fees?|charges?|commission|postage|carriage|delivery|shipping|freight",
}

# A pattern of letters and digits is unusual if less than this share of all codes follow it.
COMMON_PATTERN_SHARE = 0.05

# Minimum lines per code for the single-unit and price-variation signals to apply.
MIN_LINES_FOR_BEHAVIOUR = 10

# Signal thresholds: the share of single-unit lines and the standard deviation of log prices.
SINGLE_UNIT_SHARE = 0.95
PRICE_VARIATION = 0.4


def find_unlisted_fee_codes(
    product_lines: DataFrame, min_signals: int = 2
) -> DataFrame:
    """Return stock codes with at least ``min_signals`` signals of not being a physical product.

    One signal alone is unreliable: real products can also sell in single units or have "delivery"
    in their description. The code text (e.g. COFFEE) is not enough either, so at least one signal
    must come from the description, quantities or prices. Each row includes the likely ``kind``,
    the matched ``signs`` and the net amount, for manual review before adding it to the fee list.
    """
    code = F.col("stock_code")
    name = F.col("description")
    name_rules = [
        (kind, name.rlike(rf"(?i)\b(?:{regex})\b"))
        for kind, regex in NON_PRODUCT_KEYWORDS.items()
    ]
    code_rules = [
        (kind, code.rlike(f"(?i){regex}"))
        for kind, regex in NON_PRODUCT_KEYWORDS.items()
    ]
    keyword_kind = first_matching_label([*name_rules, *code_rules])
    has_min_lines = F.col("line_count") >= MIN_LINES_FOR_BEHAVIOUR
    behaviour_signals = {
        "single_units": has_min_lines
        & (F.col("single_unit_share") >= SINGLE_UNIT_SHARE),
        "no_list_price": has_min_lines & (F.col("price_variation") >= PRICE_VARIATION),
        "negative_prices": F.col("negative_price_share") > 0.5,
    }
    signals = {
        "unusual_code": F.col("pattern_share") < COMMON_PATTERN_SHARE,
        "booking_words": keyword_kind.isNotNull(),
        **behaviour_signals,
    }
    has_non_code_signal = first_matching_label(
        [*name_rules, *behaviour_signals.items()]
    ).isNotNull()
    matched_signals = F.array_compact(
        F.array(*(F.when(signal, label) for label, signal in signals.items()))
    )
    kind = F.coalesce(
        keyword_kind,
        first_matching_label([("adjustment", signals["negative_prices"])], "fee"),
    )
    return cast_decimals_to_double(
        _with_pattern_share(
            materialize(_profile_stock_codes(product_lines), "code-profiles")
        )
        .where((F.size(matched_signals) >= min_signals) & has_non_code_signal)
        .select(
            code,
            name,
            kind.alias("kind"),
            F.array_join(matched_signals, ",").alias("signs"),
            "line_count",
            "single_unit_share",
            "total_amount",
        )
    )


def _profile_stock_codes(product_lines: DataFrame) -> DataFrame:
    """Return each stock code's most frequent description and its quantity and price statistics."""
    log_price = F.log(F.when(F.col("price") != 0, F.abs(F.col("price").cast("double"))))
    mean_log = ratio(F.sum("logs"), F.sum("priced"))
    log_variance = ratio(F.sum("squared_logs"), F.sum("priced")) - mean_log * mean_log
    return (
        product_lines.groupBy("stock_code", "written_name")
        .agg(
            F.count("*").alias("lines"),
            F.count("quantity").alias("counted"),
            F.count_if(units() == 1).alias("singles"),
            F.count(log_price).alias("priced"),
            F.count_if(F.col("price") < 0).alias("negatives"),
            F.sum(log_price).alias("logs"),
            F.sum(log_price * log_price).alias("squared_logs"),
            F.sum("total_amount").alias("amount"),
        )
        .groupBy("stock_code")
        .agg(
            most_frequent_name(F.col("lines")).alias("description"),
            F.sum("lines").alias("line_count"),
            ratio(F.sum("singles"), F.sum("counted")).alias("single_unit_share"),
            ratio(F.sum("negatives"), F.sum("priced")).alias("negative_price_share"),
            F.sqrt(F.abs(log_variance)).alias("price_variation"),
            sum_or_zero("amount").alias("total_amount"),
        )
    )


def _with_pattern_share(profiles: DataFrame) -> DataFrame:
    """Add the share of codes with the same letter/digit pattern, e.g. 610A and 7B are both 9A."""
    pattern = F.col("stock_code")
    for regex, replacement in {r"\s+": "", r"\p{L}+": "A", "[0-9]+": "9"}.items():
        pattern = F.regexp_replace(pattern, regex, replacement)
    with_pattern = profiles.withColumn("pattern", pattern)
    share = F.col("count") / profiles.agg(F.count("*")).scalar()
    shares = (
        with_pattern.groupBy("pattern")
        .count()
        .select("pattern", share.alias("pattern_share"))
    )
    return join_null_safe(with_pattern, shares, ["pattern"])
