"""Redacts personal identifiers, and terms that could reveal them, using built-in functions.

The protected entities are the identifiers in the corpus. An entity e has information content
IC(e) = -log p(e), of which a term t reveals PMI(e; t) = log p(e | t) / p(e). Their ratio is the
term's *disclosure*: 0 if it is independent of the entity, and 1 if it never occurs without it. This
follows Sánchez and Batet's C-sanitisation, with counts from the corpus itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    lower,
    lpad,
    map_from_entries,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    rpad,
    sort_array,
    struct,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from tidetally.llm.identifiers import KINDS, find_identifiers, may_contain_identifiers
from tidetally.llm.passengers import (
    pack_passthrough_columns,
    unpack_passthrough_columns,
)
from tidetally.llm.spans import Slicer, matches, replace_spans, with_slicer
from tidetally.operators.salting import join_salted
from tidetally.operators.spreading import broadcast_if_small, join_lookup
from tidetally.storage.workspace import materialize

REMOVED, GENERALISED = "removed", "generalised"
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}+"
_SPANS_SCHEMA = (
    "array<struct<start: int, rank: int, end: int, kind: string, replacement: string>>"
)


def compute_term_disclosure(
    documents: DataFrame, context_chars: int = 80, min_support: int = 3
) -> DataFrame:
    """Return the maximum `disclosure` of each lowercase `term` found near an entity in `text`.

    A term co-occurs with an entity if it is within `context_chars` characters, which keeps the cost
    linear even for an address directory. A rare word can look correlated by chance, so a pair must
    co-occur in at least `min_support` documents. Duplicate contexts count as one co-occurrence.
    """
    texts = documents.select("text")
    mentions = materialize(_extract_mentions(texts, context_chars))
    cooccurrences = mentions.withColumn(
        "term", explode(_distinct_terms(col("context")))
    )
    pairs = materialize(
        _filter_by_support(cooccurrences, ["entity", "term"], min_support)
    )
    entities = _filter_by_support(mentions, ["entity"], min_support)
    information = log(lit(texts.count()) / col("support")).alias("information")

    terms = texts.select(explode(_distinct_terms(col("text"))).alias("term"))
    # Aggregate before the join: in a large corpus, nearly every term occurrence matches a pair.
    frequencies = terms.groupBy("term").count()
    pairs = materialize(join_salted(pairs, frequencies, "term", spread="entity"))
    pairs = join_salted(
        pairs, entities.select("entity", information), "entity", spread="term"
    )
    docs_without_entity = greatest(col("count") - col("documents"), lit(0))
    conditional_ic = log1p(docs_without_entity / col("support"))
    disclosure = coalesce(1 - try_divide(conditional_ic, col("information")), lit(0.0))
    return pairs.groupBy("term").agg(F.max(disclosure).alias("disclosure"))


def sanitise(
    documents: DataFrame,
    disclosure: DataFrame | None = None,
    broader_terms: DataFrame | None = None,
    generalise_threshold: float = 0.9,
    remove_threshold: float = 0.99,
) -> DataFrame:
    """Add the redacted `spans` (`kind`, `start`, `end`) and `sanitised_text` to each row.

    Identifiers become `[EMAIL]`, `[IP]`, `[CARD]` or `[PHONE]`. A term whose `disclosure` (computed
    from these documents by default) is at least `remove_threshold` becomes `[REMOVED]`. A term at
    or above `generalise_threshold` becomes its `broader` term in `broader_terms` if that discloses
    less, otherwise `[NAME]`, `[NUMBER]` or `[WORD]`. Terms are redacted in every document, whether
    or not it contains the entity. Spans are sorted by start, identifiers first, and overlapping
    spans are replaced as one.

    A null or empty `text` has no spans and is left unchanged. `doc_id` may be null or duplicated.
    Texts are never truncated. Duplicate rows are preserved, empty input gives empty output, and
    existing columns with either output name are overwritten.
    """
    disclosure = (
        compute_term_disclosure(documents) if disclosure is None else disclosure
    )
    risky_terms = materialize(
        disclosure.filter(col("disclosure") >= generalise_threshold)
    )
    rules = _build_redaction_rules(risky_terms, broader_terms, remove_threshold)

    # Join key between rows and their rules. Collisions are harmless: each term has a single rule.
    text = col("text")
    keyed_df = pack_passthrough_columns(
        documents, key=xxhash64("doc_id", "text"), text=text
    )
    terms = keyed_df.select("key", explode(_distinct_terms(text)).alias("term"))
    rules_by_key = (
        join_lookup(terms, rules, "term")
        .groupBy("key")
        .agg(
            map_from_entries(collect_set(struct("term", "treatment"))).alias(
                "treatments"
            )
        )
    )
    keyed_df = keyed_df.join(
        broadcast_if_small(materialize(rules_by_key)), "key", "left"
    )

    spans = sort_array(
        concat(_identifier_spans(text), _term_spans(text, col("treatments")))
    )
    output_spans = transform(
        "spans",
        lambda span: struct(*(span[n].alias(n) for n in ("kind", "start", "end"))),
    )
    sanitised = replace_spans(text, col("spans"))
    return unpack_passthrough_columns(
        keyed_df.withColumn("spans", spans),
        spans=output_spans,
        sanitised_text=sanitised,
    )


def _extract_mentions(texts: DataFrame, context_chars: int) -> DataFrame:
    """Return each mention's `row` ID, hashed `entity` and `context` of complete nearby terms."""
    text = col("text")

    def build_mentions(slice_text: Slicer) -> Column:
        def build_mention(identifier: Column) -> Column:
            # Take one extra character on each side to detect terms truncated at the boundary.
            start = identifier["start"] - context_chars - 1
            end = identifier["end"] + context_chars + 1
            before = lpad(
                slice_text(greatest(start, lit(0)), identifier["start"]),
                context_chars + 1,
                " ",
            )
            after = rpad(slice_text(identifier["end"], end), context_chars + 1, " ")
            boundary_pattern = rf"\A{_TERM}|(?<!{_TERM_CHARACTER}){_TERM}+\z"
            context = regexp_replace(
                concat_ws(" ", before, after), boundary_pattern, ""
            )
            entity = xxhash64(identifier["kind"], identifier["entity"])
            return struct(entity.alias("entity"), context.alias("context"))

        return transform(find_identifiers(text), build_mention)

    candidates = texts.filter(may_contain_identifiers(text))
    with_row_id = candidates.withColumn("row", monotonically_increasing_id())
    return with_row_id.select("row", inline(with_slicer(text, build_mentions)))


def _filter_by_support(
    occurrences: DataFrame, keys: list[str], min_support: int
) -> DataFrame:
    """Keep keys with enough `support`: the `documents` count, capped by distinct contexts."""
    doc_count = count_distinct("row")
    support = least(doc_count, count_distinct(xxhash64("context")))
    counts = occurrences.groupBy(*keys).agg(
        doc_count.alias("documents"), support.alias("support")
    )
    return counts.filter(col("support") >= min_support)


def _build_redaction_rules(
    risky_terms: DataFrame, broader_terms: DataFrame | None, remove_threshold: float
) -> DataFrame:
    """Map each risky `term` to a `treatment` struct of span kind and replacement, if known."""
    if broader_terms is None:
        candidates = risky_terms.withColumn("broader", lit(None).cast("string"))
    else:
        mappings = broader_terms.select(lower("term").alias("narrower"), "broader")
        safe_mappings = mappings.join(
            risky_terms, lower("broader") == col("term"), "left_anti"
        )
        candidates = risky_terms.join(
            safe_mappings.toDF("term", "broader"), "term", "left"
        )
    is_removed = F.max("disclosure") >= remove_threshold
    kind = when(is_removed, REMOVED).otherwise(GENERALISED)
    replacement = when(is_removed, "[REMOVED]").otherwise(F.min("broader"))
    rule = struct(kind.alias("kind"), replacement.alias("replacement"))
    return candidates.groupBy("term").agg(rule.alias("treatment"))


def _identifier_spans(text: Column) -> Column:
    def to_span(identifier: Column) -> Column:
        placeholder = concat(lit("["), upper(identifier["kind"]), lit("]"))
        return identifier.dropFields("entity").withField("replacement", placeholder)

    return transform(find_identifiers(text), to_span)


def _term_spans(text: Column, rules: Column) -> Column:
    def to_span(match: Column) -> Column:
        value = match["value"]
        rule = rules[lower(value)]
        placeholder = when(value.rlike(r"\A\p{Lu}"), "[NAME]").when(
            value.rlike(r"\A\p{N}"), "[NUMBER]"
        )
        return struct(
            match["start"].alias("start"),
            lit(len(KINDS)).alias("rank"),
            match["end"].alias("end"),
            rule["kind"].alias("kind"),
            coalesce(rule["replacement"], placeholder, lit("[WORD]")).alias(
                "replacement"
            ),
        )

    risky_matches = F.filter(
        matches(text, _TERM), lambda match: rules[lower(match["value"])].isNotNull()
    )
    empty_spans = array().cast(_SPANS_SCHEMA)
    return when(rules.isNotNull(), transform(risky_matches, to_span)).otherwise(
        empty_spans
    )


def _distinct_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))
