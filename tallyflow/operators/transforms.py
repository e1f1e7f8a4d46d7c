"""Row-level transforms: filters, projections, tokens, unnesting, keyed reduces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .running import keyed_running_sum


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as false); pushed down to the scan."""
    return df.where(predicate)


def project(df: DataFrame, *exprs) -> DataFrame:
    """Column lists, aliases and SQL expressions (strings are parsed as SQL)."""
    return df.select(*[F.expr(e) if isinstance(e, str) else e for e in exprs])


def tokenize(df: DataFrame, col: str, key: str, word: str = "word", pos: str = "pos") -> DataFrame:
    """Flat-map each line to its space-separated tokens with their 1-based position.

    NULL lines and non-empty lines of only spaces give no tokens; otherwise trailing
    spaces are dropped and the line is split at every single space, keeping empty tokens
    (``' a  b  '`` gives ``'', 'a', '', 'b'``; ``''`` gives one ``''``). Only U+0020 counts
    as a space; tabs are ordinary characters.
    """
    line = F.col(col)
    trimmed = F.regexp_replace(line, " +\\z", "")
    keep = line.isNotNull() & ((line == "") | (trimmed != ""))
    return (df.where(keep)
            .select(key, F.posexplode(F.split(trimmed, " ", -1)).alias("_p", word))
            .select(key, (F.col("_p") + 1).cast("int").alias(pos), word))


def unnest_rows(df: DataFrame, array_col: str, *keep: str) -> DataFrame:
    """One row per element of an array of structs (inner: a NULL or empty array gives no rows)."""
    return df.select(*keep, F.inline(array_col))


def keyed_reduce(df: DataFrame, keys: list[str], value: str, out: str = "total",
                 seq: str | None = None, emit: str = "final") -> DataFrame:
    """Rolling sum per key: ``emit='final'`` gives one total per key (partial aggregation),
    ``emit='each'`` gives the running total after every record in ``seq`` order (``seq``
    numeric and unique; hot keys are split into blocks of ``seq``)."""
    if emit == "final":
        return df.groupBy(*keys).agg(F.sum(value).alias(out))
    return keyed_running_sum(df, keys, seq, value, out)


def word_count(df: DataFrame, col: str, key: str) -> DataFrame:
    """Count per token of ``col`` (partial aggregation before the shuffle)."""
    return tokenize(df, col, key).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
