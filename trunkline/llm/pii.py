"""Detect and redact personal data (PII) using only built-in Spark functions.

Regular expressions match the protected entities: email and IP addresses, card numbers and phone numbers. Masking
these is not enough when a nearby name or street allows re-identification, so corpus statistics are also used to
measure how much each term `t` discloses about each entity `c`:

    disclosure(t, c) = PMI(t; c) / IC(c) = log(p(t, c) / (p(t) p(c))) / -log p(c)

A score of 1 means the term reveals as much as the entity itself. Throughout the corpus, terms are generalised above
one threshold and removed above a higher one (Sánchez and Batet, "C-sanitized", 2016).
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    lag,
    lead,
    left,
    length,
    lit,
    log,
    lower,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from trunkline.llm.corpus import select_document_texts, join_decisions, stored
from trunkline.operators.skew import skew_join, hint_sort_merge_join

GENERALISED, REMOVED = "generalised", "removed"
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Thresholds and co-occurrence rules for detecting revealing terms.

    An entity mentioned in at least `min_texts` distinct texts co-occurs with every other term in its documents.
    For rarer entities this would flag every rare word in those documents, so only terms within `context_words` of
    a mention count. A term that also appears without the entity must co-occur with it in at least `min_texts`
    distinct texts, so duplicates alone cannot trigger redaction in other documents. `protected_terms` lists
    additional entities, such as diagnoses, which are matched case-insensitively as whole words.
    """

    generalise_from: float = 0.95
    remove_from: float = 0.99
    context_words: int = 10
    min_texts: int = 2
    protected_terms: tuple[str, ...] = ()


@dataclass(frozen=True)
class _SpanKind:
    """Detection rule for one kind of span. The cheap `hint` regex prefilters texts, and `valid` filters matches."""

    name: str
    pattern: str
    hint: str = ""
    valid: Callable[[Column], Column] = isnotnull
    entity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (index % 2 + 1)
        return when(product > 9, product - 9).otherwise(product)

    weighted_digits = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), apply_luhn_weight
    )
    passes_luhn = aggregate(weighted_digits, lit(0), lambda acc, x: acc + x) % 10 == 0
    return length(_extract_digits(value)).between(12, 19) & passes_luhn


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep matching linear and prevent
# stack overflows on very long runs of letters or digits.
_BASE_SPAN_KINDS = (
    _SpanKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    _SpanKind(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        r"\.[0-9]",
        _is_ip_address,
    ),
    _SpanKind(
        "card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card_number, _extract_digits
    ),
    _SpanKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"\+[0-9]", _is_phone, _extract_digits
    ),
)
BASE_KINDS = tuple(kind.name for kind in _BASE_SPAN_KINDS)
_TERM_KIND = _SpanKind("term", f"{_TERM_CHARACTER}+")
_PROTECTED_KIND_NAME = "protected"


def find_personal_data(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return `doc_id` and the PII `spans` of each document, with spans sorted by start offset and then kind.

    Each span has a `kind`, `start` and exclusive `end` offsets in code points, and the `replacement` used by
    `redact_personal_data`. The kinds are `BASE_KINDS` (leftmost non-overlapping matches within each kind), followed
    by `protected`, `generalised` and `removed`. Revealing terms contained in another span are omitted.

    Null or empty texts have no spans, and long texts are never truncated. IDs are handled as in
    `deduplicate_by_id`, and other columns are ignored. Empty input returns an empty DataFrame.
    """
    texts = select_document_texts(docs)
    mentions = _find_mentions(texts, policy)
    entity_spans = mentions.withColumn(
        "replacement", concat(lit("["), "kind", lit("]"))
    )
    fields = ["kind", "start", "end", "replacement"]
    revealing_spans = _find_revealing_spans(
        texts, stored(_score_revealing_terms(texts, mentions, policy)), policy
    )
    spans = entity_spans.select("doc_id", *fields).unionByName(
        revealing_spans.select("doc_id", *fields)
    )

    rank = array_position(
        lit([*BASE_KINDS, _PROTECTED_KIND_NAME, GENERALISED, REMOVED]), col("kind")
    )
    preceding = (
        Window.partitionBy("doc_id")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = spans.withColumn("rank", rank).withColumn(
        "covered", coalesce(F.max("end").over(preceding), lit(0))
    )
    filtered_spans = spans.filter(
        ~col("kind").isin(GENERALISED, REMOVED) | (col("end") > col("covered"))
    )
    sorted_spans = sort_array(
        collect_list(struct("start", "rank", struct(*fields, "covered").alias("span")))
    )
    spans_by_doc = filtered_spans.groupBy("doc_id").agg(
        sorted_spans["span"].alias("spans")
    )
    findings = texts.select("doc_id").join(spans_by_doc, "doc_id", "left")
    return findings.withColumn("spans", coalesce("spans", array()))


def find_revealing_terms(
    docs: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Return each `term` that violates the policy, with its maximum `disclosure` and the entity kind it `reveals`."""
    texts = select_document_texts(docs)
    return _score_revealing_terms(texts, _find_mentions(texts, policy), policy)


def redact_personal_data(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Return `doc_id` and `text` with the spans from `find_personal_data` redacted. Overlapping spans share a mask."""

    def redact_text(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(
                F.slice(characters, start + 1, greatest(end - start, lit(0))), ""
            )

        def render_prefix_and_mask(span: Column) -> Column:
            mask = when(
                span["start"] >= span["covered"], span["replacement"]
            ).otherwise("")
            return concat(slice_text(span["covered"], span["start"]), mask)

        suffix = slice_text(array_max("spans.end"), size(characters))
        return concat(
            array_join(transform("spans", render_prefix_and_mask), ""), suffix
        )

    # Each substring call is linear in the string length, so split the text into a character array once.
    redacted = transform(array(split("text", "")), redact_text)[0]
    joined = select_document_texts(docs).join(
        findings.select("doc_id", "spans"), "doc_id", "left"
    )
    return joined.select(
        "doc_id", when(size("spans") > 0, redacted).otherwise(col("text")).alias("text")
    )


def _find_matches(texts: DataFrame, kinds: tuple[_SpanKind, ...]) -> DataFrame:
    """Return each match with its offsets and the text `before` and `after` it, up to adjacent matches of its kind."""

    def extract_matches(kind: _SpanKind) -> Column:
        match_struct = struct(
            lit(kind.name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("value"),
            split("text", kind.pattern).alias("before"),
        )
        return when(col("text").rlike(kind.hint), match_struct)

    extracted = texts.select(
        "doc_id", inline(array(*map(extract_matches, kinds)))
    ).filter(size("value") > 0)
    gaps = extracted.withColumn("after", F.slice("before", 2, size("value")))
    matches = gaps.select(
        "doc_id",
        "kind",
        posexplode(arrays_zip("value", "before", "after")).alias("place", "at"),
    )
    matches = matches.select("doc_id", "kind", "place", "at.*").filter(
        col("value").isNotNull()
    )
    window = Window.partitionBy("doc_id", "kind").orderBy("place")
    with_end = matches.withColumn(
        "end", F.sum(length("before") + length("value")).over(window).cast("int")
    )
    return with_end.withColumn("start", col("end") - length("value"))


def _extract_terms(text: Column | str) -> Column:
    return regexp_extract_all(lower(text), lit(_TERM_KIND.pattern), 0)


def _with_word_positions(matches: DataFrame) -> DataFrame:
    """Add counts of the document's words that start before each match (`lead`) and finish by its end (`passed`).

    A word that crosses a match boundary therefore counts as context on that side. Words are counted per text
    fragment, using the preceding character to detect whether the fragment continues a word.
    """

    def count_words(*fragments: Column | str) -> Column:
        return size(_extract_terms(concat_ws("", *fragments)))

    window = Window.partitionBy("doc_id", "kind").orderBy("place")
    one = lit(1)
    following_text = concat_ws("", "after", lead("value").over(window))
    boundary_chars = {
        "previous": right(lag("value").over(window), one),
        "next": left(following_text, one),
    }
    n_words = count_words("previous", "before", "value")
    counts = matches.withColumns(boundary_chars).withColumn(
        "begun", n_words - count_words("previous")
    )
    total = F.sum("begun").over(window).cast("int")
    mid_word = (
        lower(concat(right("value", one), "next"))
        .rlike(_TERM_CHARACTER * 2)
        .cast("int")
    )
    return counts.withColumns(
        {
            "lead": total - n_words + count_words("previous", "before"),
            "passed": total - mid_word,
        }
    )


def _find_mentions(texts: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    """Return valid matches with their normalized `entity` and word positions."""
    kinds = _BASE_SPAN_KINDS
    if policy.protected_terms:
        choices = "|".join(
            map(re.escape, sorted(policy.protected_terms, key=len, reverse=True))
        )
        kinds += (
            _SpanKind(
                _PROTECTED_KIND_NAME,
                f"(?iu)(?<!{_TERM_CHARACTER})(?:{choices})(?!{_TERM_CHARACTER})",
            ),
        )
    value = col("value")
    entity_exprs = (
        when((col("kind") == kind.name) & kind.valid(value), kind.entity(value))
        for kind in kinds
    )
    mentions = _with_word_positions(_find_matches(texts, kinds)).select(
        "doc_id",
        "kind",
        "start",
        "end",
        "lead",
        "passed",
        coalesce(*entity_exprs).alias("entity"),
    )
    return stored(mentions.filter(col("entity").isNotNull()))


def _find_nearby_terms(
    tokenized: DataFrame, mentions: DataFrame, radius: int
) -> DataFrame:
    """Return each `term` within `radius` words of a mention. Context windows are sliced before exploding to rows."""

    def add_context(mention: Column) -> Column:
        start = greatest(mention["lead"] - radius, lit(0))
        slices = F.slice("words", start + 1, mention["lead"] - start), F.slice(
            "words", mention["passed"] + 1, radius
        )
        return mention.withField("context", array_union(*slices))

    by_doc = mentions.groupBy("doc_id").agg(
        collect_list(struct("kind", "entity", "lead", "passed")).alias("all")
    )
    windows = tokenized.join(by_doc, "doc_id").select(
        "doc_id", "text_hash", inline(transform("all", add_context))
    )
    return windows.select(
        "kind", "entity", explode("context").alias("term"), "text_hash", "doc_id"
    ).distinct()


def _find_cooccurring_terms(tokenized: DataFrame, mentions: DataFrame) -> DataFrame:
    """Return each `term` that occurs anywhere before or after a mention, once per entity and document."""
    entity_bounds = mentions.groupBy("doc_id", "kind", "entity").agg(
        F.max("lead").alias("lead"), F.min("passed").alias("passed")
    )
    pii_docs = tokenized.join(entity_bounds, "doc_id", "left_semi")
    words = pii_docs.select(
        "doc_id", "text_hash", posexplode("words").alias("place", "term")
    )
    term_bounds = words.groupBy("doc_id", "text_hash", "term").agg(
        F.min("place").alias("first"), F.max("place").alias("last")
    )
    is_outside_mention = (col("first") < col("lead")) | (col("last") >= col("passed"))
    pairs = (
        hint_sort_merge_join(term_bounds)
        .join(entity_bounds, "doc_id")
        .filter(is_outside_mention)
    )
    return pairs.select("kind", "entity", "term", "text_hash", "doc_id")


def _score_revealing_terms(
    texts: DataFrame, mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    entity_key = ["kind", "entity"]
    pii_docs = join_decisions(
        texts, mentions.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    tokenized = stored(
        pii_docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            _extract_terms("text").alias("words"),
        )
    )
    is_recurring = (count_distinct("text_hash") >= policy.min_texts).alias("recurs")
    by_entity = mentions.join(tokenized.drop("words"), "doc_id").groupBy(*entity_key)
    entity_freqs = stored(
        by_entity.agg(count_distinct("doc_id").alias("with_entity"), is_recurring)
    )
    enriched_mentions = stored(skew_join(mentions, entity_freqs, entity_key, "doc_id"))
    nearby_terms = _find_nearby_terms(
        tokenized, enriched_mentions.filter("NOT recurs"), policy.context_words
    )
    cooccurrences = nearby_terms.unionByName(
        _find_cooccurring_terms(tokenized, enriched_mentions.filter("recurs"))
    )
    pairs = cooccurrences.groupBy(*entity_key, "term").agg(
        count("*").alias("with_both"), count_distinct("text_hash").alias("texts")
    )
    term_freqs = (
        _document_terms(texts).groupBy("term").agg(count("*").alias("with_term"))
    )
    counts = skew_join(
        skew_join(stored(pairs), entity_freqs, entity_key, "term"),
        stored(term_freqs),
        "term",
        "entity",
    )
    supported = counts.filter(
        (col("texts") >= policy.min_texts) | (col("with_both") == col("with_term"))
    )

    information_content = log(lit(texts.count()) / col("with_entity"))
    pmi = log(col("with_both") / col("with_term")) + information_content
    # An entity present in every document has zero information content, so no term can disclose it.
    scored = supported.withColumn("disclosure", try_divide(pmi, information_content))
    max_disclosure = F.max(struct("disclosure", col("kind").alias("reveals")))
    violations = scored.filter(col("disclosure") >= policy.generalise_from)
    return (
        violations.groupBy("term")
        .agg(max_disclosure.alias("worst"))
        .select("term", "worst.*")
    )


def _document_terms(texts: DataFrame) -> DataFrame:
    return texts.select(
        "doc_id", explode(array_distinct(_extract_terms("text"))).alias("term")
    )


def _find_revealing_spans(
    texts: DataFrame, term_scores: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of revealing terms, computing offsets only for documents that contain one."""
    term_hash = xxhash64("term").alias("term_hash")
    terms = _document_terms(texts).select("doc_id", term_hash)
    doc_ids = (
        join_decisions(terms, term_scores.select(term_hash), "term_hash", "left_semi")
        .select("doc_id")
        .distinct()
    )
    words = _find_matches(
        join_decisions(texts, doc_ids, "doc_id", "left_semi"), (_TERM_KIND,)
    )
    spans = skew_join(
        words.withColumn("term", lower("value")),
        term_scores,
        "term",
        ["doc_id", "place"],
        "inner",
    )
    should_remove = col("disclosure") >= policy.remove_from
    return spans.withColumns(
        {
            "kind": when(should_remove, REMOVED).otherwise(GENERALISED),
            "replacement": when(should_remove, "").otherwise(
                concat(lit("["), "reveals", lit("-related]"))
            ),
        }
    )
