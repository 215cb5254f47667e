"""Product recommendations based on items frequently bought with each customer's purchases.

Association rules ("baskets with A also contain B") score candidate products, and best sellers fill
any remaining slots. Customers are never cross joined with the full catalogue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.periods import timestamp_ntz_literal
from tillhouse.operators.joins import Lookup, join_lookup
from tillhouse.operators.running import with_running_aggregates
from tillhouse.operators.sizing import tasks_for
from tillhouse.operators.top import top_per_group
from tillhouse.products.baskets import product_pairs
from tillhouse.products.returns import CUSTOMER_PRODUCT_KEYS
from tillhouse.products.silver import is_sale
from tillhouse.session import run_concurrently
from tillhouse.sources.scratch import materialize

# Thresholds for a rule A -> B: the share of A's baskets containing B, and the lift over baseline.
MIN_CONFIDENCE = 0.05
MIN_LIFT = 3.0

# Smoothing prior: baskets without B added to every A, so rare products don't get high confidence.
_PRIOR_BASKETS = 10

# Maximum number of popularity ranks exploded from a single row.
_RANKS_PER_ROW = 1000

# A customer is a hot key when their purchases and rule matches exceed this share of a task's rows.
_HOT_KEY_SHARE = 0.1


def product_recommendations(goods: DataFrame, cutoff: date, k: int = 10) -> DataFrame:
    """Rank the top ``k`` unpurchased products for each customer with a sale before the cutoff."""
    history = goods.where(
        is_sale()
        & F.isnotnull("customer_id")
        & (F.col("invoice_date") < timestamp_ntz_literal(cutoff))
    )
    spark = goods.sparkSession
    purchase_counts = history.groupBy(*CUSTOMER_PRODUCT_KEYS).agg(
        F.count("*").alias("times")
    )
    purchases, rules = run_concurrently(
        spark,
        [
            lambda: Lookup.store(purchase_counts, "bought"),
            lambda: Lookup.store(_mine_association_rules(history), "rules"),
        ],
    )
    product_counts, customer_counts = _estimate_key_counts(purchases.rows, rules.rows)
    n_rows = customer_counts.rows.agg(F.sum("count")).first()[0] or 0
    n_scoring_tasks = tasks_for(spark, n_rows)
    is_hot_key = F.col("count") > _HOT_KEY_SHARE * n_rows / n_scoring_tasks
    hot_keys = Lookup.measure(customer_counts.rows.where(is_hot_key))

    def select_top_unpurchased(
        candidates: DataFrame, score: Column, n_tasks: int
    ) -> DataFrame:
        # Partition by customer so each task emits only its top candidates. Hot keys are salted by
        # stock code to avoid skew.
        combined = candidates.unionByName(purchases.rows, allowMissingColumns=True)
        unpurchased = (
            join_lookup(
                combined, hot_keys, ["customer_id"], "left", key_counts=hot_keys.rows
            )
            .withColumn("portion", F.when(F.isnotnull("count"), F.hash("stock_code")))
            .repartition(n_tasks, "customer_id", "portion")
            .groupBy(*CUSTOMER_PRODUCT_KEYS, "portion")
            .agg(score.alias("score"), F.count("times").alias("times"))
            .where(F.col("times") == 0)
            .drop("times", "portion")
        )
        return top_per_group(
            unpurchased, ["customer_id"], k, [F.desc("score"), "stock_code"]
        )

    rule_matches = join_lookup(
        purchases.rows,
        rules,
        ["stock_code"],
        key_counts=product_counts.rows,
        tasks=n_scoring_tasks,
    )
    rule_matches = rule_matches.select(
        "customer_id",
        F.col("suggests").alias("stock_code"),
        (F.col("times") * F.col("strength")).alias("score"),
    )
    rule_candidates = select_top_unpurchased(
        rule_matches, F.sum("score"), n_scoring_tasks
    )
    rule_candidates = materialize(rule_candidates.drop("place"), "chosen-codes")
    candidates = rule_candidates.unionByName(
        _recommend_best_sellers(purchases.rows, rule_candidates, k)
    )
    max_candidates = purchases.n_rows + 2 * k * customer_counts.n_rows
    n_ranking_tasks = tasks_for(spark, purchases.n_rows + max_candidates)
    return select_top_unpurchased(candidates, F.max("score"), n_ranking_tasks).drop(
        "score"
    )


def _estimate_key_counts(
    purchases: DataFrame, rules: DataFrame
) -> tuple[Lookup, Lookup]:
    """Return the ``count`` of purchase rows plus rule matches, per stock code and per customer."""
    weight = F.coalesce("n_rules", F.lit(0)) + 1
    product_counts = Lookup.store(
        purchases.groupBy("stock_code")
        .count()
        .join(
            rules.groupBy("stock_code").agg(F.count("*").alias("n_rules")),
            "stock_code",
            "left",
        )
        .select(
            "stock_code",
            weight.alias("weight"),
            (F.col("count") * weight).alias("count"),
        ),
        "code-workloads",
    )
    weights = product_counts.select("stock_code", "weight")
    customer_counts = (
        join_lookup(purchases, weights, ["stock_code"], key_counts=product_counts.rows)
        .groupBy("customer_id")
        .agg(F.sum("weight").alias("count"))
    )
    return product_counts, Lookup.store(customer_counts, "customer-workloads")


def _mine_association_rules(history: DataFrame) -> DataFrame:
    """Mine ``stock_code`` -> ``suggests`` rules. Strengths are integers so that sums are exact."""
    directions = [
        F.struct(
            F.col(f"code_{source}").alias("stock_code"),
            F.col(f"code_{target}").alias("suggests"),
            F.col(f"invoices_{source}").alias("baskets"),
        )
        for source, target in ("ab", "ba")
    ]
    confidence = F.col("pair_invoices") / (F.col("baskets") + _PRIOR_BASKETS)
    return (
        product_pairs(history)
        .where(F.col("lift") >= MIN_LIFT)
        .select("pair_invoices", F.inline(F.array(*directions)))
        .where(confidence >= MIN_CONFIDENCE)
        .select("stock_code", "suggests", F.ceil(confidence * 10_000).alias("strength"))
    )


def _recommend_best_sellers(
    purchases: DataFrame, rule_candidates: DataFrame, k: int
) -> DataFrame:
    """Return best sellers as a fallback for customers with fewer than ``k`` rule-based candidates.

    Fallbacks score below every rule-based candidate. For a customer who has purchased ``n``
    products, the top ``n + k`` best sellers are guaranteed to include ``k`` unpurchased ones.
    """
    buyer_counts = purchases.groupBy("stock_code").count()
    ranked = with_running_aggregates(
        buyer_counts, [], [-F.col("count"), "stock_code"], sums={"rank": F.lit(1)}
    )
    best_sellers = Lookup.store(ranked.drop("count"), "popular-codes")
    covered_customers = (
        rule_candidates.groupBy("customer_id").count().where(F.col("count") >= k)
    )
    first = F.col("first_rank")
    last = F.col("last_rank")
    fallback_ranks = (
        purchases.groupBy("customer_id")
        .agg((F.count("*") + k).alias("last_rank"))
        .join(covered_customers, "customer_id", "left_anti")
        .withColumn(
            "first_rank", F.explode(F.sequence(F.lit(1), last, F.lit(_RANKS_PER_ROW)))
        )
        .repartition("customer_id", first)
        .withColumn(
            "rank",
            F.explode(F.sequence(first, F.least(first + _RANKS_PER_ROW - 1, last))),
        )
    )
    return join_lookup(fallback_ranks, best_sellers, ["rank"]).select(
        *CUSTOMER_PRODUCT_KEYS, (-F.col("rank")).alias("score")
    )
