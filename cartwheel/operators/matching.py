"""Matching of rows in time: for each row, the latest earlier one that is large enough.

A join on the keys would pair every row of a busy key with every other. Instead each wanted
amount is split into binary ranges: all amounts of at least ``a`` fall into at most one range
for each binary digit, and an amount lies in as many ranges as it has digits of one. Within a
range, the latest earlier row is a running maximum, which a bucketed scan finds however many
rows share a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.operators.scan import prefix
from cartwheel.session import stored

# Amounts are below 2 to this power.
DIGITS = 32


def latest_match(wanted: DataFrame, offered: DataFrame, by: Sequence[str], time: str, amount: str, key: str,
                 carry: Sequence[str] = ()) -> DataFrame:
    """For each row of ``wanted``, the latest row of ``offered`` that covers it.

    A row covers another if they agree in ``by``, its ``time`` isn't later and its whole-number
    ``amount`` isn't smaller. Among equal times the largest ``key`` counts. Rows with a NULL among
    these columns, or an amount below 1, match nothing.

    Returns ``wanted`` with ``match``, a struct of the other row's time, key and ``carry`` columns,
    NULL without a match. Both sides need all columns named; ``key`` is unique in ``wanted``.
    """
    complete = F.lit(True)
    for c in (*by, time, amount, key):
        complete = complete & F.col(c).isNotNull()
    complete = complete & (F.col(amount) > 0)
    a, digits = F.col(amount).cast("long"), F.sequence(F.lit(0), F.lit(DIGITS - 1))

    # Range n of digit d holds the amounts n * 2^d to (n + 1) * 2^d - 1; only odd n are needed.
    holds = F.transform(digits, lambda d: F.struct(d.alias("digit"), F.call_function("shiftright", a, d).alias("range")))
    above = F.transform(digits, lambda d: F.struct(d.alias("digit"), (F.call_function("shiftright", a - 1, d) + 1).alias("range")))

    def ranges(df: DataFrame, of, late: int, match, own) -> DataFrame:
        return (df.where(complete).withColumn("in", F.explode(F.filter(of, lambda r: r["range"] % 2 == 1)))
                .select(*by, F.col("in.digit").alias("digit"), F.col("in.range").alias("range"),
                        (F.unix_micros(F.col(time).cast("timestamp")) * 2 + late).alias("at"), match.alias("offer"), own.alias("asks")))

    offer = F.struct(F.col(time).alias(time), F.col(key).alias(key), *[F.col(c).alias(c) for c in carry])
    offers = ranges(offered, holds, 0, offer, F.lit(None).cast(wanted.schema[key].dataType))
    asks = ranges(wanted, above, 1, F.lit(None).cast(offers.schema["offer"].dataType), F.col(key))
    # Ranges that nobody asks for play no part.
    asked = asks.select(*by, "digit", "range").distinct()
    both = stored(offers.join(asked, [*by, "digit", "range"], "left_semi").unionByName(asks), "offers_and_asks")
    latest = prefix(both, "at", {"match": (F.col("offer"), "max")}, by=[*by, "digit", "range"])
    found = latest.where("asks IS NOT NULL AND match IS NOT NULL").groupBy(F.col("asks").alias(key)).agg(F.max("match").alias("match"))
    return wanted.join(found, key, "left")
