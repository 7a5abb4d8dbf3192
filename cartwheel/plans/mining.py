"""Basket-mining jobs: frequent itemsets, association rules and suggestions.

Invoice baskets hold normalised stock codes (or descriptions); customer
baskets hold the descriptions a customer owns on net. Supports are exact
integer thresholds, ceil(min_support * N) baskets.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.functions.text import clean_description
from cartwheel.operators import baskets as B
from cartwheel.operators import patterns as P
from cartwheel.operators.sampling import split
from cartwheel.plans import retail as _R
from cartwheel.session import save_tables, stored
from cartwheel.sources.tables import retail_lines

# Thresholds of the original invoice and customer analyses.
INVOICE_SUPPORT = 0.5
INVOICE_CONFIDENCE = 0.6
CUSTOMER_SUPPORT = 0.07
CUSTOMER_LIFT = 1.0
TOP_RULES = 5


@dataclass
class CrossSell:
    suggestions: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    n_baskets: int


def cross_sell(baskets: DataFrame, min_support: float = INVOICE_SUPPORT,
               min_confidence: float = INVOICE_CONFIDENCE, key: str = "InvoiceNo") -> CrossSell:
    """Mine ``baskets`` once and derive itemsets, rules and per-basket suggestions."""
    baskets = P.stored_baskets(baskets)
    found, n = P.fit(baskets, min_support)
    sets = P.itemsets(found, n)
    rules = stored(P.single_consequent_rules(sets, n, min_confidence), "rules")
    return CrossSell(P.suggest(baskets, rules, key), sets, rules, n)


def cross_sell_backtest(baskets: DataFrame, min_support: float, min_confidence: float, seed: int = 24,
                        train_fraction: float = 0.8, key: str = "InvoiceNo") -> DataFrame:
    """Rules mined on the training baskets, with what they are worth on the others.

    Sides follow from a seeded hash of ``key``. Every rule has a row, even if no test basket bears on it.
    """
    train, test = split(P.stored_baskets(baskets), key, seed=seed, train_fraction=train_fraction)
    found, n = P.fit(train, min_support)
    rules = stored(P.single_consequent_rules(P.itemsets(found), n, min_confidence), "rules")
    return P.backtest(test, rules.select("antecedent", "consequent", "confidence"), key)


def frequent_itemsets(baskets: DataFrame, min_support: float, with_support: bool = False) -> DataFrame:
    found, n = P.fit(P.stored_baskets(baskets), min_support)
    out = P.itemsets(found, n)
    return out if with_support else out.drop("support")


def description_baskets(lines: DataFrame) -> DataFrame:
    """Invoice baskets of exact, non-empty description text."""
    return B.invoice_baskets(lines, item=F.col("Description"))


def clean_description_baskets(lines: DataFrame) -> DataFrame:
    """Invoice baskets of descriptions with stop words and small numbers removed."""
    return B.invoice_baskets(lines, item=clean_description("Description"))


@dataclass
class Affinity:
    top: DataFrame
    itemsets: DataFrame
    rules: DataFrame
    n_baskets: int


def customer_affinity(lines: DataFrame, min_support: float = CUSTOMER_SUPPORT,
                      min_lift: float = CUSTOMER_LIFT, n: int = TOP_RULES) -> Affinity:
    """Frequent customer description sets, every rule with lift >= min_lift, top ``n``."""
    found, n_baskets = P.fit(P.stored_baskets(B.customer_baskets(lines)), min_support)
    sets = P.itemsets(found, n_baskets)
    rules = P.all_rules(sets.select("items", "freq"), n_baskets, min_lift)
    top = rules.orderBy(F.desc("lift"), "antecedent", "consequent").limit(n)
    return Affinity(top, sets, rules, n_baskets)


def code_pair_counts(lines: DataFrame, min_count: int = 2) -> DataFrame:
    baskets = stored(B.invoice_baskets(lines), "baskets")
    n = baskets.count()
    return P.pair_counts(baskets, n, min_count)


def approx_itemsets(baskets: DataFrame, min_support: float, error: float = 0.01) -> DataFrame:
    """Itemsets within ``error`` of ``min_support``.

    The sets are mined exactly at ``min_support``, which meets every bound of
    the approximate contract with zero estimation error.
    """
    found, n = P.fit(P.stored_baskets(baskets), min_support)
    return P.itemsets(found, n).select("items", "support")


# Jobs over the tables in a folder, at thresholds that give non-trivial output
# on invoice data (the original 0.5 invoice support finds no set there).

CODE_SUPPORT = 0.02
CODE_CONFIDENCE = 0.15
DESCRIPTION_SUPPORT = 0.01
DESCRIPTION_CONFIDENCE = 0.1


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return retail_lines(spark, root)


def frequent_itemsets_job(spark, root):
    return frequent_itemsets(B.invoice_baskets(_lines(spark, root)), CODE_SUPPORT)


def confidence_rules_job(spark, root):
    return cross_sell(B.invoice_baskets(_lines(spark, root)), CODE_SUPPORT, CODE_CONFIDENCE).rules


def invoice_cross_sell_job(spark, root, out: str | None = None):
    """Suggestions per invoice; the code sets and rules behind them are saved under ``out``."""
    found = cross_sell(B.invoice_baskets(_lines(spark, root)), CODE_SUPPORT, CODE_CONFIDENCE)
    save_tables(spark, "invoice_cross_sell", {"itemsets": found.itemsets, "rules": found.rules}, out)
    return found.suggestions


def cross_sell_backtest_job(spark, root):
    return cross_sell_backtest(B.invoice_baskets(_lines(spark, root)), CODE_SUPPORT, CODE_CONFIDENCE)


def description_itemsets_job(spark, root):
    return frequent_itemsets(description_baskets(_lines(spark, root)), DESCRIPTION_SUPPORT, True)


def description_cross_sell_job(spark, root, out: str | None = None):
    """Suggestions per invoice; the description sets and rules behind them are saved under ``out``."""
    found = cross_sell(description_baskets(_lines(spark, root)), DESCRIPTION_SUPPORT, DESCRIPTION_CONFIDENCE)
    save_tables(spark, "description_cross_sell", {"itemsets": found.itemsets, "rules": found.rules}, out)
    return found.suggestions


def clean_description_itemsets_job(spark, root):
    return frequent_itemsets(clean_description_baskets(_lines(spark, root)), DESCRIPTION_SUPPORT, True)


def customer_itemsets_job(spark, root):
    return frequent_itemsets(B.customer_baskets(_lines(spark, root)), CUSTOMER_SUPPORT, True)


def lift_rules_job(spark, root):
    return customer_affinity(_lines(spark, root)).rules


def customer_affinity_job(spark, root, out: str | None = None):
    """The strongest rules; all customer sets and rules are saved under ``out``."""
    found = customer_affinity(_lines(spark, root))
    save_tables(spark, "customer_affinity", {"itemsets": found.itemsets, "rules": found.rules}, out)
    return found.top


def code_pair_counts_job(spark, root):
    return code_pair_counts(_lines(spark, root), 2)


def approx_itemsets_job(spark, root):
    return approx_itemsets(B.invoice_baskets(_lines(spark, root)), CODE_SUPPORT, 0.01)


# Reference SQL (DuckDB dialect) for the exact mining jobs. Itemsets of every
# size come from a recursive query that extends each basket's frequent sets by
# a larger item and keeps an extension when enough baskets share it.

def _itemsets_sql(baskets_sql: str, min_support: float, with_support: bool) -> str:
    support = ", freq / n AS support" if with_support else ""
    return f"""
WITH RECURSIVE b AS ({baskets_sql}),
bi AS (SELECT DISTINCT k, unnest(items) AS item FROM b),
nb AS (SELECT CAST(count(*) AS DOUBLE) AS n, ceil({min_support} * count(*)) AS m FROM b),
s(k, items, last) AS (
  SELECT k, [item], item FROM bi QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT m FROM nb)
  UNION ALL
  SELECT s.k, list_append(s.items, bi.item), bi.item FROM s JOIN bi ON bi.k = s.k AND bi.item > s.last
  QUALIFY count(*) OVER (PARTITION BY list_append(s.items, bi.item)) >= (SELECT m FROM nb)
),
f AS (SELECT items, count(*) AS freq FROM s GROUP BY items)
SELECT items, freq{support} FROM f, nb"""


def _rules_sql(itemsets_sql: str, n_sql: str) -> str:
    return f"""
WITH f AS ({itemsets_sql}), nb AS ({n_sql}),
r AS (SELECT list_filter(f.items, lambda x: x <> y) AS antecedent, [y] AS consequent, f.freq AS freq_ac
      FROM f, unnest(f.items) AS u(y) WHERE len(f.items) >= 2)
SELECT r.antecedent, r.consequent, r.freq_ac / a.freq AS confidence,
       (r.freq_ac / a.freq) / (c.freq / nb.n) AS lift, r.freq_ac / nb.n AS support
FROM r JOIN f a ON a.items = r.antecedent JOIN f c ON c.items = r.consequent, nb"""


_CODE_BASKETS = (f"SELECT invoice AS k, coalesce(list(DISTINCT {_R._code('StockCode')}) "
                 f"FILTER (WHERE {_R._code('StockCode')} <> ''), []) AS items FROM ({_R._KEPT}) GROUP BY invoice")
_DESCRIPTION_BASKETS = (f"SELECT invoice AS k, coalesce(list(DISTINCT Description) FILTER (WHERE Description <> ''), "
                        f"[]) AS items FROM ({_R._KEPT}) GROUP BY invoice")
_CUSTOMER_BASKETS = _R.CUSTOMER_BASKETS_SQL.replace("SELECT CustomerID, coalesce", "SELECT CustomerID AS k, coalesce")
_N_INVOICES = f"SELECT CAST(count(DISTINCT invoice) AS DOUBLE) AS n FROM ({_R._KEPT})"

FREQUENT_ITEMSETS_SQL = _itemsets_sql(_CODE_BASKETS, CODE_SUPPORT, False)
DESCRIPTION_ITEMSETS_SQL = _itemsets_sql(_DESCRIPTION_BASKETS, DESCRIPTION_SUPPORT, True)
CUSTOMER_ITEMSETS_SQL = _itemsets_sql(_CUSTOMER_BASKETS, CUSTOMER_SUPPORT, True)
CONFIDENCE_RULES_SQL = (f"SELECT * FROM ({_rules_sql(FREQUENT_ITEMSETS_SQL, _N_INVOICES)}) "
                        f"WHERE confidence >= {CODE_CONFIDENCE}")

INVOICE_CROSS_SELL_SQL = f"""
WITH b AS ({_CODE_BASKETS}), r AS ({CONFIDENCE_RULES_SQL}),
m AS (SELECT b.k, list(DISTINCT r.consequent[1]) AS s FROM b, r
      WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1]) GROUP BY b.k)
SELECT b.k AS InvoiceNo, list_sort(b.items) AS items, coalesce(list_sort(m.s), []) AS suggestions
FROM b LEFT JOIN m USING (k)"""

_SIDE = "CAST('0x' || substr(md5('24:' || k), 1, 8) AS BIGINT) {} 0.8 * 4294967296"
_TRAIN = f"SELECT * FROM ({_CODE_BASKETS}) WHERE {_SIDE.format('<')}"

CROSS_SELL_BACKTEST_SQL = f"""
WITH r AS (SELECT * FROM ({_rules_sql(_itemsets_sql(_TRAIN, CODE_SUPPORT, False), f"SELECT CAST(count(*) AS DOUBLE) AS n FROM ({_TRAIN})")})
           WHERE confidence >= {CODE_CONFIDENCE}),
t AS MATERIALIZED (SELECT * FROM ({_CODE_BASKETS}) WHERE {_SIDE.format('>=')}),
c AS (SELECT r.antecedent, r.consequent, any_value(r.confidence) AS confidence, count_if(list_has_all(t.items, r.antecedent)) AS n_applies,
             count_if(list_has_all(t.items, r.antecedent) AND list_has_all(t.items, r.consequent)) AS n_hits,
             count_if(list_has_all(t.items, r.consequent)) / count(t.k) AS share
      FROM r LEFT JOIN t ON true GROUP BY 1, 2)
SELECT antecedent, consequent, confidence, n_applies, n_hits, n_hits / nullif(n_applies, 0) AS test_confidence,
       n_hits / nullif(n_applies, 0) / nullif(share, 0) AS test_lift FROM c"""

CODE_PAIR_COUNTS_SQL = f"""
WITH b AS ({_CODE_BASKETS}), bi AS (SELECT DISTINCT k, unnest(items) AS item FROM b),
nb AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM b)
SELECT x.item AS code_a, y.item AS code_b, count(*) AS n_baskets, count(*) / max(nb.n) AS share
FROM bi x JOIN bi y ON x.k = y.k AND x.item < y.item, nb
GROUP BY 1, 2 HAVING count(*) >= 2"""

_N_CUSTOMERS = f"SELECT CAST(count(*) AS DOUBLE) AS n FROM ({_R.CUSTOMER_BASKETS_SQL})"

LIFT_RULES_SQL = f"""
WITH f AS ({CUSTOMER_ITEMSETS_SQL}), nb AS ({_N_CUSTOMERS}),
sp AS (SELECT f.items, f.freq AS freq_ac, m FROM f, range(1, CAST(pow(2, len(f.items)) AS BIGINT) - 1) AS t(m)
       WHERE len(f.items) >= 2),
r AS (SELECT list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 1) AS antecedent,
             list_filter(items, lambda x, i: (m >> (i - 1)) & 1 = 0) AS consequent, freq_ac FROM sp),
j AS (SELECT r.*, a.freq AS freq_a, c.freq AS freq_c FROM r JOIN f a ON a.items = r.antecedent
      JOIN f c ON c.items = r.consequent)
SELECT antecedent, consequent, freq_a / nb.n AS antecedent_support, freq_c / nb.n AS consequent_support,
       freq_ac / nb.n AS support, CAST(freq_ac AS DOUBLE) / freq_a AS confidence,
       (CAST(freq_ac AS DOUBLE) * nb.n) / (CAST(freq_a AS DOUBLE) * freq_c) AS lift,
       freq_ac / nb.n - (freq_a / nb.n) * (freq_c / nb.n) AS leverage,
       CASE WHEN freq_ac = freq_a THEN 'Infinity'::DOUBLE
            ELSE (1 - freq_c / nb.n) / (1 - CAST(freq_ac AS DOUBLE) / freq_a) END AS conviction
FROM j, nb WHERE CAST(freq_ac AS HUGEINT) * CAST(nb.n AS HUGEINT) >= CAST(freq_a AS HUGEINT) * freq_c"""

DESCRIPTION_CROSS_SELL_SQL = f"""
WITH b AS ({_DESCRIPTION_BASKETS}),
r AS (SELECT * FROM ({_rules_sql(DESCRIPTION_ITEMSETS_SQL, _N_INVOICES)}) WHERE confidence >= {DESCRIPTION_CONFIDENCE}),
m AS (SELECT b.k, list(DISTINCT r.consequent[1]) AS s FROM b, r
      WHERE list_has_all(b.items, r.antecedent) AND NOT list_contains(b.items, r.consequent[1]) GROUP BY b.k)
SELECT b.k AS InvoiceNo, list_sort(b.items) AS items, coalesce(list_sort(m.s), []) AS suggestions
FROM b LEFT JOIN m USING (k)"""

CUSTOMER_AFFINITY_SQL = f"SELECT * FROM ({LIFT_RULES_SQL}) ORDER BY lift DESC, antecedent, consequent LIMIT {TOP_RULES}"
