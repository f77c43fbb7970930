"""Cluster streaming posts into stories with an online topic model updated on every batch."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    explode,
    greatest,
    lit,
    nullif,
    stack,
    unix_seconds,
)

from tidetally.functions.clock import SECONDS_PER_HOUR
from tidetally.functions.text import join_terms, split_terms
from tidetally.models import topics
from tidetally.operators.ranking import top_words
from tidetally.operators.words import POST_TOTAL_SENTINEL, deduplicate_posts
from tidetally.storage.batch_log import BatchLog
from tidetally.storage.keyed_table import KeyedTable, add_count
from tidetally.storage.workspace import materialize, scratch_tables
from tidetally.streaming.job import StreamJob

_MIN_STORY_SHARE = 0.005
# Terms are pruned at this weight, which a single occurrence decays to after ten half-lives.
_MIN_DECAYED_WEIGHT = 0.001


@dataclass
class StoriesJob(StreamJob):
    """Assigns each post, when first seen, to one of at most `max_stories` stories or to none.

    Model weights decay based on the posts' timestamps. A story whose weight gets too low is evicted,
    and its slot is reused, with a new ID, for the next group of co-occurring words.
    """

    max_stories: int = 32
    half_life_seconds: int = SECONDS_PER_HOUR
    size: int = 8
    output_mode = "append"
    rereads_batch = True

    @cached_property
    def members(self) -> KeyedTable:
        """One row per post, with its story (null if unassigned) and its story-specific terms."""
        schema = "post_id bigint, story_id bigint, probability double, own_terms array<string>"
        return self.output_table("members", schema, ["post_id"])

    @cached_property
    def reports(self) -> BatchLog:
        """Each active story's post count and most frequent story-specific terms after each batch."""
        schema = (
            "story_id bigint, post_count bigint, rank bigint, word string, cnt bigint"
        )
        return self.output_log("reports", schema)

    @cached_property
    def _weights(self) -> KeyedTable:
        return self.state_table("weights", topics.WEIGHTS_SCHEMA, ["topic_id", "term"])

    @cached_property
    def _term_counts(self) -> KeyedTable:
        return self.state_table(
            "terms", "lang string, term string, cnt bigint", ["lang", "term"]
        )

    @cached_property
    def _word_counts(self) -> KeyedTable:
        schema = "story_id bigint, word string, cnt bigint"
        return self.state_table("word_counts", schema, ["story_id", "word"])

    @cached_property
    def _progress(self) -> BatchLog:
        return BatchLog(
            self.spark, self.state_path("progress"), "second bigint, next_id bigint"
        )

    def plan(self, posts: DataFrame) -> dict[str, DataFrame]:
        return {"posts": posts.select("post_id", "received_at", "lang", "text")}

    def publish(self, batch_id: int, posts: DataFrame) -> None:
        with scratch_tables():
            existing_posts = self.members.read(before=batch_id, matching=posts)
            new_posts = deduplicate_posts(posts, "lang", "text").join(
                existing_posts, "post_id", "left_anti"
            )
            new_posts = topics.store_in_blocks(topics.extract_post_terms(new_posts))
            assignments, story_ids = self._assign(new_posts, batch_id)
            story_id = nullif("topic_id", lit(topics.BACKGROUND_TOPIC_ID))
            members = assignments.withColumn("story_id", story_id)
            self.members.upsert(members, batch_id)
            self._report_stories(
                members.filter(col("story_id").isNotNull()), story_ids, batch_id
            )

    def _assign(self, posts: DataFrame, batch_id: int) -> tuple[DataFrame, list[int]]:
        """Assign topics to new posts and update the model. Return assignments and active story IDs."""
        last_update, next_id = self._progress.previous_row(batch_id) or (None, 1)
        now = posts.agg(
            greatest(unix_seconds(F.max("received_at")), lit(last_update))
        ).first()[0]
        decay_factor = (
            1.0
            if last_update is None
            else 0.5 ** ((now - last_update) / self.half_life_seconds)
        )

        examples = materialize(topics.deduplicate_examples(posts))
        term_counts = self._term_counts.changes(
            materialize(topics.count_terms(examples)), batch_id, add_count
        )
        term_counts = materialize(term_counts.drop("previous", "arrival"))
        self._term_counts.upsert(term_counts, batch_id)
        background = materialize(topics.compute_background_shares(term_counts))

        previous_weights = self._weights.read(before=batch_id)
        free_slots = self.max_stories - len(_sum_story_weights(previous_weights))
        seeds = topics.seed_topics(
            examples, background, free_slots, previous_weights, next_id
        )
        assignments = materialize(
            topics.assign(posts, background, previous_weights.unionByName(seeds))
        )
        training_rows = assignments.select(
            "topic_id", "lang", join_terms("terms").alias("terms")
        ).distinct()
        weights = materialize(
            topics.recompute_weights(
                training_rows.withColumn("terms", split_terms("terms")), background
            )
            .unionByName(
                previous_weights.withColumn("weight", col("weight") * decay_factor)
            )
            .groupBy("topic_id", "term")
            .agg(F.sum("weight").alias("weight"))
            .filter(col("weight") > _MIN_DECAYED_WEIGHT)
        )
        story_weights = _sum_story_weights(weights)
        min_weight = _MIN_STORY_SHARE * sum(story_weights.values())
        story_ids = [
            story_id
            for story_id, weight in story_weights.items()
            if weight >= min_weight
        ]
        weights = weights.filter(col("topic_id").isin(story_ids))
        self._weights.replace(weights, batch_id)
        self._progress.write_row(
            batch_id, second=now, next_id=max([next_id - 1, *story_weights]) + 1
        )
        return assignments, story_ids

    def _report_stories(
        self, members: DataFrame, story_ids: list[int], batch_id: int
    ) -> None:
        """Write each story's top words. Counts only grow, so rank just the previous top and changed words."""
        words = members.withColumn(
            "word", explode(array_append("own_terms", POST_TOTAL_SENTINEL))
        )
        batch_counts = materialize(
            words.groupBy("story_id", "word").agg(count("*").alias("cnt"))
        )
        changed_counts = materialize(
            self._word_counts.changes(batch_counts, batch_id, add_count)
        )
        self._word_counts.upsert(changed_counts, batch_id)

        unpivot_expr = stack(
            lit(2), "word", "cnt", lit(POST_TOTAL_SENTINEL), "post_count"
        )
        totals = (
            changed_counts.select("story_id", "word", "cnt")
            .union(self.reports.previous(batch_id).select("story_id", unpivot_expr))
            .filter(col("story_id").isin(story_ids))
            .groupBy("story_id", "word")
            .agg(F.max("cnt").alias("cnt"))
        )
        is_post_total = col("word") == POST_TOTAL_SENTINEL
        post_counts = totals.filter(is_post_total).select(
            "story_id", col("cnt").alias("post_count")
        )
        top_story_words = top_words(
            totals.filter(~is_post_total), self.size, ["story_id"]
        )
        self.reports.write(top_story_words.join(post_counts, "story_id"), batch_id)


def _sum_story_weights(weights: DataFrame) -> dict[int, float]:
    return dict(weights.groupBy("topic_id").agg(F.sum("weight")).collect())
