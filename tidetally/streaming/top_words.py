"""Streaming jobs that report the most frequent words in posts after each micro-batch."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, count, inline, lit

from tidetally.operators import payloads, reports
from tidetally.operators.ranking import TOP_SIZE, top_words
from tidetally.operators.words import explode_words, filter_by_keywords, word_counts
from tidetally.sources.tables import SCHEMAS
from tidetally.storage.batch_log import BatchLog
from tidetally.streaming.job import StreamJob


@dataclass
class TopWordsJob(StreamJob):
    """Counts words in posts that match any of `keywords` and reports the top `size` words.

    Counts never decrease, so the new top words always come from the previous ranking or the words
    updated in this batch. The cost of a batch is therefore independent of the vocabulary size.
    """

    keywords: Sequence[str] = ()
    size: int = TOP_SIZE

    @cached_property
    def reports(self) -> BatchLog:
        """Output log of the word ranking after each batch."""
        return self.output_log("reports", "rank bigint, word string, cnt bigint")

    def announce(self) -> None:
        self._report_leaders(self.reports.latest())

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        return {"changed": word_counts(filter_by_keywords(posts, self.keywords))}

    def publish(self, batch_id: int, changed: DataFrame) -> None:
        previous_ranking = self.reports.previous(batch_id)
        candidates = top_words(changed, self.size).unionByName(previous_ranking)
        # There are at most 2 * `size` rows, so coalesce to one partition to avoid another shuffle.
        totals = candidates.coalesce(1).groupBy("word").agg(F.max("cnt").alias("cnt"))
        self._report_leaders(self.reports.write(top_words(totals, self.size), batch_id))

    def _report_leaders(self, ranking: DataFrame) -> None:
        self.report(reports.format_ranking(ranking.collect(), self.size))


class PayloadTopWordsJob(TopWordsJob):
    """Runs `TopWordsJob` on raw JSON lines, quarantining malformed payloads instead of failing."""

    @cached_property
    def quarantine(self) -> BatchLog:
        """Output log of payloads that cannot be parsed as a post, notice or keep-alive."""
        return self.output_log("quarantine", SCHEMAS["post_payloads"])

    def plan(self, raw: DataFrame) -> dict[str, DataFrame]:
        decoded = payloads.decode(raw)
        outputs = super().plan(decoded.filter(col("kind") == payloads.POST))
        return {
            **outputs,
            "bad": decoded.filter(col("kind") == payloads.BAD).select(raw.columns),
        }

    def publish(self, batch_id: int, changed: DataFrame, bad: DataFrame) -> None:
        self.quarantine.write(bad, batch_id)
        super().publish(batch_id, changed)


@dataclass
class FrequentWordsJob(StreamJob):
    """Reports all words with a relative frequency of at least `share`, and none below `share / 2`.

    The state is a single frequent-items sketch whose size depends only on `share`. It is sized to
    overestimate relative frequencies by less than `share / 4`, and it never underestimates them.
    """

    share: float = 0.002
    output_mode = "complete"

    @cached_property
    def reports(self) -> BatchLog:
        """Output log of the frequent words and their estimated counts after each batch."""
        return self.output_log(
            "reports", "word string, cnt_estimate bigint, total_words bigint"
        )

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        k = lit(math.ceil(2 / self.share))
        # The sketch error is at most 3.5 / (4/3 * max_items_tracked) of the total, or `share / 8`.
        max_items_tracked = lit(math.ceil(21 / self.share))
        top_k = call_function("approx_top_k", col("word"), k, max_items_tracked)
        total_words = count("*").alias("total_words")
        return {"totals": explode_words(posts).agg(top_k.alias("items"), total_words)}

    def publish(self, batch_id: int, totals: DataFrame) -> None:
        estimates = totals.select(
            inline("items").alias("word", "cnt_estimate"), "total_words"
        )
        # The threshold is midway between the inclusion (`share`) and exclusion (`share / 2`) bounds.
        frequent = estimates.filter(
            col("cnt_estimate") >= 0.75 * self.share * col("total_words")
        )
        counts = self.reports.write(frequent, batch_id).withColumnRenamed(
            "cnt_estimate", "cnt"
        )
        self.report(
            reports.format_report(
                reports.build_word_report(top_words(counts), TOP_SIZE)
            )
        )
