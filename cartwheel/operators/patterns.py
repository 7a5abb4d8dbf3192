"""Frequent itemsets, association rules and basket suggestions.

Baskets are dealt into blocks of bounded size. A set that enough baskets hold is
frequent in at least one block too, so each block is mined by itself, and the sets
found are then counted in the blocks that did not report them. No task reads more
than its blocks, however many baskets hold an item. Support thresholds are turned
into an exact integer minimum count first, because a fractional threshold such
as 0.07 times 100 baskets rounds up to 8 in floating point. Rules with
multi-item consequents are built with DataFrame joins, and suggestions block by
block in the tasks, so that nothing larger than the frequent item list reaches
the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import stored

# Baskets mined together. Smaller blocks report more sets that are frequent by chance.
BASKETS_PER_BLOCK = 50_000

# A block has at least so many baskets that a frequent set lies in this many of them, on average.
COUNT_PER_BLOCK = 100

# Parts that the baskets with one item are dealt into where rules are looked up by item.
SALTS = 64


def min_count(min_support: float, n: int) -> int:
    """ceil(min_support * n) computed exactly on the decimal value given."""
    if not 0 < float(min_support) <= 1:
        raise ValueError("min_support must lie in (0, 1]")
    return max(1, math.ceil(Fraction(str(min_support)) * n))


def stored_baskets(baskets: DataFrame) -> DataFrame:
    """``baskets`` written as a table of many files of like size, since mining gives each task one to read."""
    return stored(baskets.hint("rebalance"), "baskets")


def by_block(df: DataFrame, blocks: int) -> DataFrame:
    """``df`` with each ``block`` in a part of its own; dealt by hash, some tasks would have several."""
    return df.repartitionById(blocks, "block")


def _bitmaps(block) -> tuple[list, np.ndarray]:
    """The distinct items of an Arrow table of baskets in order, and for each a row of bits that tell which baskets hold it."""
    import pyarrow.compute as pc  # needed in mining tasks alone

    baskets = block["items"].combine_chunks()
    items = pc.list_flatten(baskets).dictionary_encode()
    names = items.dictionary.to_pylist()
    order = sorted(range(len(names)), key=names.__getitem__)
    place = np.argsort(order)
    held = np.zeros((len(names), len(baskets)), dtype=bool)
    held[place[items.indices.to_numpy()], pc.list_parent_indices(baskets).to_numpy()] = True
    return [names[i] for i in order], np.packbits(held, axis=1)


def _grow(prefix: list, items: list, held: np.ndarray, least: int) -> Iterator[tuple[list, int]]:
    """Sets of ``prefix`` and some ``items`` that at least ``least`` baskets hold; ``held`` has the baskets of each item."""
    counts = np.bitwise_count(held).sum(axis=1, dtype=np.int64)
    kept = np.flatnonzero(counts >= least)
    items, held = [items[i] for i in kept], held[kept]
    for i, item in enumerate(items):
        found = [*prefix, item]
        yield found, int(counts[kept[i]])
        yield from _grow(found, items[i + 1:], held[i + 1:] & held[i], least)


def _counts(block, found: Iterator[tuple[list, int]]):
    """The sets ``found`` in ``block`` and their counts as an Arrow table."""
    import pyarrow as pa  # needed in mining tasks alone

    sets, counts = [], []
    for items, count in found:
        sets.append(items)
        counts.append(int(count))
    number = pa.array([block["block"][0].as_py()] * len(sets) if sets else [], pa.int32())
    return pa.table({"items": pa.array(sets, block.schema.field("items").type), "block": number, "freq": pa.array(counts, pa.int64())})


def fit(baskets: DataFrame, min_support: float, items: str = "items",
        block_size: int | None = None) -> tuple[DataFrame, int]:
    """The sets (items sorted ascending, freq) that at least ceil(s * N) baskets hold.

    Returns them and N, the number of baskets (empty baskets included). The
    baskets are read several times, so pass what ``stored_baskets`` returns unless
    they are cheap to make.
    """
    data = baskets.select(F.col(items).alias("items")).where(F.col(items).isNotNull())
    n = data.count()
    k = min_count(min_support, n) if n else 1
    singles = data.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    names = [r.item for r in singles.where(F.col("n") >= k).collect()]
    size = block_size or max(BASKETS_PER_BLOCK, math.ceil(COUNT_PER_BLOCK / min_support))
    blocks = max(1, math.ceil(n / size))
    held = stored(data.select(F.filter("items", lambda x: x.isin(*names)).alias("items"), F.floor(F.rand(24) * blocks).cast("int").alias("block"))
                  .where(F.size("items") > 0), "blocks")
    least = math.ceil(k / blocks)
    schema = f"items {held.schema['items'].dataType.simpleString()}, block int, freq long"

    def mined(block):
        return _counts(block, _grow([], *_bitmaps(block), least))

    def counted(block, sets):
        names, bits = _bitmaps(block)
        row = {name: i for i, name in enumerate(names)}
        wanted = (x for x in sets["items"].to_pylist() if all(item in row for item in x))
        return _counts(block, ((x, np.bitwise_count(np.bitwise_and.reduce(bits[[row[item] for item in x]])).sum(dtype=np.int64))
                               for x in wanted))

    local = stored(by_block(held, blocks).groupBy("block").applyInArrow(mined, schema), "sets_by_block")
    # A block that does not report a set holds it fewer than ``least`` times.
    known = local.groupBy("items").agg(F.sum("freq").alias("n"), F.collect_set("block").alias("seen"))
    open_sets = known.where((F.size("seen") < blocks) & (F.col("n") + (blocks - F.size("seen")) * (least - 1) >= k))
    missing = open_sets.select("items", F.explode(F.array_except(F.sequence(F.lit(0), F.lit(blocks - 1)), "seen")).alias("block"))
    rest = by_block(held, blocks).groupBy("block").cogroup(by_block(missing, blocks).groupBy("block")).applyInArrow(counted, schema)
    sets = local.union(rest).groupBy("items").agg(F.sum("freq").alias("freq")).where(F.col("freq") >= k)
    return sets, n


def itemsets(sets: DataFrame, n: int | None = None) -> DataFrame:
    """The frequent sets that ``fit`` found, with their count and, given N, support.

    They are counted again on every use, so the result is written once here.
    """
    if n is not None:
        sets = sets.withColumn("support", F.col("freq") / F.lit(float(n)))
    return stored(sets, "itemsets")


def single_consequent_rules(sets: DataFrame, n: int, min_confidence: float) -> DataFrame:
    """Rules X - {y} -> y for frequent X of 2+ items with confidence >= ``min_confidence``.

    ``sets`` holds every frequent set (items sorted, freq); each rule's
    antecedent and consequent are frequent too, so two equi-joins on the
    sorted arrays supply their counts.
    """
    split = sets.where(F.size("items") >= 2).select(
        "items", F.col("freq").alias("freq_ac"), F.explode("items").alias("_y"))
    split = split.select(F.array_remove("items", F.col("_y")).alias("antecedent"),
                         F.array("_y").alias("consequent"), "freq_ac")
    fa = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a"))
    fc = sets.where(F.size("items") == 1).select(F.col("items").alias("consequent"), F.col("freq").alias("freq_c"))
    r = split.join(fa, "antecedent").join(fc, "consequent")
    conf = F.col("freq_ac").cast("double") / F.col("freq_a")
    nd = F.lit(float(n))
    r = r.select("antecedent", "consequent", conf.alias("confidence"),
                 (conf / (F.col("freq_c") / nd)).alias("lift"), (F.col("freq_ac") / nd).alias("support"))
    return r.where(F.col("confidence") >= F.lit(float(min_confidence)))


def containing(baskets: DataFrame, sets: DataFrame, counts: DataFrame, column: str) -> DataFrame:
    """Each basket (column ``held``) with each row of ``sets`` whose array ``column`` it contains.

    A set is looked up by its rarest item alone, by ``counts`` (item, freq), and the baskets with
    one item are dealt into parts, so an item that many baskets hold brings them neither together
    in one task nor in contact with all its sets.
    """
    items = sets.select(column, F.explode(column).alias("item"))
    rarest = items.join(counts, "item").groupBy(column).agg(F.min_by("item", F.struct("freq", "item")).alias("item"))
    lookup = stored(sets.join(rarest, column).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))), "sets_by_item")
    dealt = baskets.select("*", F.pmod(F.xxhash64(*baskets.columns), F.lit(SALTS)).cast("int").alias("part"), F.explode("held").alias("item"))
    return dealt.join(lookup, ["item", "part"]).where(F.size(F.array_except(column, "held")) == 0).drop("item", "part")


def applying(baskets: DataFrame, rules: DataFrame, key: str, items: str = "items") -> DataFrame:
    """(key, held, antecedent, consequents) for every basket and antecedent that it contains.

    ``held`` are the basket's items that occur in any rule.
    """
    # The frequent items, which mining has had on the driver too.
    names = [r[0] for r in rules.select(F.explode(F.concat("antecedent", "consequent"))).distinct().collect()]
    held = baskets.select(key, F.filter(items, lambda x: x.isin(*names)).alias("held")).where(F.size("held") > 0)
    counts = held.select(F.explode("held").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    sets = rules.groupBy("antecedent").agg(F.flatten(F.collect_list("consequent")).alias("consequents"))
    return containing(held, sets, counts, "antecedent")


def suggest(baskets: DataFrame, rules: DataFrame, key: str, items: str = "items") -> DataFrame:
    """Per basket, consequents of rules whose antecedent it holds, minus its items.

    Baskets are dealt into blocks of bounded size, each of which meets all rules in one task.
    Only the baskets and the rules are shuffled, not what they lead to.
    """
    blocks = max(1, math.ceil(baskets.count() / BASKETS_PER_BLOCK))
    given = baskets.select(key, items, F.floor(F.rand(24) * blocks).cast("int").alias("block"))
    sets = rules.groupBy("antecedent").agg(F.flatten(F.collect_list("consequent")).alias("consequents"))
    every = sets.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def added(block, rules):
        import pyarrow as pa  # needed in mining tasks alone
        import pyarrow.compute as pc

        known = list(zip(rules["antecedent"].to_pylist(), rules["consequents"].to_pylist()))
        names = sorted({item for sides in known for side in sides for item in side})
        row = {name: i for i, name in enumerate(names)}
        listed, held_by = pa.array(names, pa.string()), block[items].combine_chunks()
        place = pc.fill_null(pc.index_in(pc.list_flatten(held_by), value_set=listed), -1).to_numpy()
        held = np.zeros((len(names), block.num_rows), dtype=bool)
        held[place[place >= 0], pc.list_parent_indices(held_by).to_numpy()[place >= 0]] = True
        bits = np.packbits(held, axis=1)
        found = np.zeros_like(bits)
        for antecedent, consequents in known:
            found[[row[c] for c in consequents]] |= np.bitwise_and.reduce(bits[[row[a] for a in antecedent]])
        new = np.unpackbits(found & ~bits, axis=1, count=block.num_rows).T
        ends = np.append(0, new.sum(axis=1, dtype=np.int64).cumsum())
        suggested = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), listed.take(pa.array(np.nonzero(new)[1])))
        return block.select([key, items]).append_column("suggestions", suggested)

    kinds = ", ".join(f"`{c}` {baskets.schema[c].dataType.simpleString()}" for c in (key, items))
    return by_block(given, blocks).groupBy("block").cogroup(by_block(every, blocks).groupBy("block")).applyInArrow(
        added, f"{kinds}, suggestions array<string>")


def backtest(baskets: DataFrame, rules: DataFrame, key: str, items: str = "items") -> DataFrame:
    """How rules with a single consequent do on baskets that they weren't mined from.

    Adds to each rule ``n_applies``, the baskets with its antecedent, ``n_hits``, those that have
    the consequent too, ``test_confidence``, their ratio, and ``test_lift``, the ratio divided by
    the consequent's share of all baskets. Ratios are NULL where their divisor is 0.
    """
    n = baskets.count()
    result = F.explode("consequents").alias("_c")
    counts = applying(baskets, rules, key, items).select("antecedent", "held", result).groupBy("antecedent", "_c").agg(
        F.count(F.lit(1)).alias("n_applies"), F.count_if(F.array_contains("held", F.col("_c"))).alias("n_hits"))
    holders = baskets.select(F.explode(items).alias("_c")).groupBy("_c").agg(F.count(F.lit(1)).alias("_n"))
    found = rules.withColumn("_c", F.col("consequent")[0]).join(counts, ["antecedent", "_c"], "left").join(holders, "_c", "left")
    confidence = F.try_divide("n_hits", "n_applies")
    return found.na.fill(0, ["n_applies", "n_hits"]).select(
        *rules.columns, "n_applies", "n_hits", confidence.alias("test_confidence"),
        F.try_divide(confidence, F.col("_n") / F.lit(float(n or 1))).alias("test_lift"))


def all_rules(sets: DataFrame, n: int, min_lift: float = 1.0) -> DataFrame:
    """Every split of each frequent set into antecedent and consequent, with measures.

    ``sets`` holds (items sorted, freq) for all frequent sets, so every subset
    of a frequent set is present. A rule is kept when lift >= ``min_lift``,
    tested exactly in integers as freq(A+C) * N >= min_lift * freq(A) * freq(C).
    """
    big = sets.where(F.size("items") >= 2)
    largest = big.agg(F.max(F.size("items"))).first()[0] or 0
    none = F.array().cast(sets.schema["items"].dataType)
    splits = big.select("items", F.col("freq").alias("freq_ac"), none.alias("antecedent"), none.alias("consequent"))
    for i in range(largest):  # the next item goes to either side, on rows of their own
        item = F.slice("items", i + 1, 1)
        sides = F.array(F.struct(F.concat("antecedent", item).alias("a"), F.col("consequent").alias("c")),
                        F.struct(F.col("antecedent").alias("a"), F.concat("consequent", item).alias("c")))
        split = F.when(F.size("items") > i, sides).otherwise(F.slice(sides, 1, 1))
        splits = splits.select("items", "freq_ac", F.explode(split).alias("s")).select(
            "items", "freq_ac", F.col("s.a").alias("antecedent"), F.col("s.c").alias("consequent"))
    splits = splits.where((F.size("antecedent") > 0) & (F.size("consequent") > 0)).drop("items")
    fa = sets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_a"))
    fc = sets.select(F.col("items").alias("consequent"), F.col("freq").alias("freq_c"))
    r = splits.join(fa, "antecedent").join(fc, "consequent")
    ratio = Fraction(str(min_lift))
    dec = "decimal(38,0)"
    lift_ok = (F.col("freq_ac").cast(dec) * F.lit(n * ratio.denominator).cast(dec)
               >= F.col("freq_a").cast(dec) * F.col("freq_c").cast(dec) * F.lit(ratio.numerator).cast(dec))
    r = r.where(lift_ok)
    nd = F.lit(float(n))
    f_a, f_c, f_ac = (F.col(c).cast("double") for c in ("freq_a", "freq_c", "freq_ac"))
    s_a, s_c, s_ac = f_a / nd, f_c / nd, f_ac / nd
    # Ratios of exact integer counts, each rounded once; lift is symmetric in
    # antecedent and consequent bit for bit.
    conf = f_ac / f_a
    lift = (f_ac * nd) / (f_a * f_c)
    return r.select(
        "antecedent", "consequent",
        s_a.alias("antecedent_support"), s_c.alias("consequent_support"), s_ac.alias("support"),
        conf.alias("confidence"), lift.alias("lift"),
        (s_ac - s_a * s_c).alias("leverage"),
        F.when(F.col("freq_ac") == F.col("freq_a"), F.lit(float("inf")))
        .otherwise((F.lit(1.0) - s_c) / (F.lit(1.0) - conf)).alias("conviction"),
    )


def pair_counts(baskets: DataFrame, n: int, min_count: int = 2, items: str = "items") -> DataFrame:
    """Baskets holding each unordered pair of distinct items a < b.

    Each basket gives a row for every first code, and that row one for every
    later code, so no row ever holds all pairs; counts are combined map-side
    before the shuffle.
    """
    firsts = baskets.select(F.col(items).alias("_items"), F.posexplode(items).alias("_i", "code_a"))
    later = F.slice("_items", F.col("_i") + 2, F.size("_items"))
    pairs = firsts.select("code_a", F.explode(later).alias("code_b"))
    return (
        pairs.groupBy("code_a", "code_b").agg(F.count(F.lit(1)).alias("n_baskets"))
        .where(F.col("n_baskets") >= min_count)
        .withColumn("share", F.col("n_baskets") / F.lit(float(n)))
    )
