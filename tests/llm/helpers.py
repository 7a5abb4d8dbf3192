"""Small tables for the corpus operators; all texts are made up for the tests."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def words(seed: int, n: int) -> list[str]:
    r = random.Random(seed)
    return ["".join(r.choice("abcdefghij") for _ in range(r.randint(2, 7))) for _ in range(n)]


def table(spark, texts, first=0):
    """Documents with ascending ids; a pair (id, text) sets the id itself."""
    rows = [t if isinstance(t, tuple) else (i + first, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, None, "s", len(t or "")) for i, t in rows], SCHEMA)


def odd_table(spark, more=()):
    """Nulls in every column, an empty and a blank text, a repeated row and a repeated id."""
    long = " ".join(words(9, 30_000))
    return table(spark, [(1, "one two three four"), (1, "one two three four"), (1, "another text"), (None, "no id here"),
                         (None, None), (5, None), (6, ""), (7, " \n\n "), (8, "É ñ 漢字 ok"), (9, long), *more])
