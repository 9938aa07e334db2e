"""Token counts of a corpus from the exact histogram of encoded lengths."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.bpe import automaton, texts_of
from ledgerline.llm.scratch import staged

BLOCK = 1024  # lengths summed together before the sums over blocks


def length_histogram(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``n_tokens`` and the number of ``documents`` that encode to so many.

    Null and empty texts have 0 tokens. Each task counts before the shuffle.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = automaton(tokenizer)
        for batch in batches:
            for _, texts in texts_of(batch.column(0)):
                yield pa.RecordBatch.from_pydict({"n_tokens": pa.array([model.count(x) for x in texts], pa.int64())})

    return docs.select("text").mapInArrow(count, "n_tokens long").groupBy("n_tokens").agg(F.count("*").alias("documents"))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """The histogram with what it answers for a context limit of ``n_tokens`` on each row.

    - ``documents_from``, ``tokens_from``: documents at least that long, and their tokens
    - ``tokens_kept``: tokens left when every document is cut at the limit
    - ``share_within``: share of documents that fit whole, so the first row that
      reaches q has the q-quantile of the lengths
    An empty histogram gives no rows. It is written once, since it is read
    twice and counting tokens again would take as long as the first time.
    """
    histogram = staged(histogram, "token_histogram").withColumn("block", F.floor(F.col("n_tokens") / BLOCK))
    sums = {"documents_from": F.sum("documents"), "tokens_from": F.sum(F.col("n_tokens") * F.col("documents"))}
    blocks = histogram.groupBy("block").agg(*(x.alias(f"{k}_later") for k, x in sums.items()))
    later = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)  # a row for each 1,024 lengths
    every = Window.partitionBy()
    blocks = blocks.select(
        "block",
        F.sum("documents_from_later").over(every).alias("documents_all"),
        F.sum("tokens_from_later").over(every).alias("tokens_all"),
        *(F.coalesce(F.sum(f"{k}_later").over(later), F.lit(0)).alias(f"{k}_later") for k in sums),
    )
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens"))
    out = histogram.join(blocks, "block")
    for k, x in sums.items():
        out = out.withColumn(k, x.over(within) + F.col(f"{k}_later"))
    return out.select(
        "n_tokens",
        "documents",
        *sums,
        (F.col("tokens_all") - F.col("tokens_from") + F.col("n_tokens") * F.col("documents_from")).alias("tokens_kept"),
        (1 - (F.col("documents_from") - F.col("documents")) / F.col("documents_all")).alias("share_within"),
    )


def truncated_totals(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """``context_limit`` and the tokens left when every document is cut at it, for any limits."""
    cut = [F.sum(F.least("n_tokens", F.lit(x)) * F.col("documents")) for x in limits]
    row = F.array(*(F.struct(F.lit(x).cast("long").alias("context_limit"), F.coalesce(c, F.lit(0)).cast("long").alias("tokens")) for x, c in zip(limits, cut, strict=True)))
    return histogram.agg(row.alias("rows")).select(F.inline("rows"))
