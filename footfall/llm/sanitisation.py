"""Redact personal data, along with the terms from which it could be inferred.

Redacting an address is not enough if the text keeps a word that occurs almost exclusively with that
address. Following Sánchez and Batet's "C-sanitized" (2016), a term discloses the fraction
``PMI(entity, term) / IC(entity)`` of an entity's information, with all probabilities estimated over
the whole corpus. Everything here runs in the JVM.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_union,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    first,
    flatten,
    forall,
    format_string,
    get,
    greatest,
    inline,
    isnotnull,
    length,
    lit,
    log,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    try_element_at,
    upper,
    when,
    xxhash64,
)

from footfall.llm.rows import InputRows, join_group_totals
from footfall.llm.spans import bind, regex_match_spans, replace_spans, prefix_scan
from footfall.operators.joins import filter_by_membership, join_lookup
from footfall.runtime import materialize, repartition_if_small

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"
REVEALING_TERM_KIND = "term"
REDACTION_MARKER = "[REDACTED]"


@dataclass(frozen=True)
class EntityKind:
    """A type of protected entity: the leftmost matches of ``pattern`` that pass ``is_valid``.

    ``identity`` normalises a mention; mentions with equal normalised values are the same entity.
    """

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    identity: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weighted_digit(position: Column) -> Column:
            product = substring(digits, -position, lit(1)).cast("int") * (
                2 - position % 2
            )
            return when(product > 9, product - 9).otherwise(product)

        positions = sequence(lit(1), length(digits))
        checksum = aggregate(
            positions, lit(0), lambda acc, position: acc + weighted_digit(position)
        )
        return when(length(digits).between(13, 19), checksum % 10 == 0)

    return bind(_extract_digits(value), passes_luhn)


def _is_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not change what matches. They keep matching time
# linear and stack depth constant.
DIRECT_IDENTIFIERS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityKind(
        "ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    EntityKind("card", r"[0-9](?:[\x20-]?+[0-9])++", _is_card_number, _extract_digits),
    EntityKind(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _extract_digits
    ),
)


def named_entities(kind: str, names: Sequence[str]) -> EntityKind:
    """Build an entity kind matching names, such as people or diagnoses, as case-insensitive whole words."""
    alternatives = "|".join(
        re.escape(name) for name in sorted(filter(None, names), key=len)[::-1]
    )
    pattern = (
        f"(?iu)(?<!{TERM_CHARACTER})(?:{alternatives or '(?!)'})(?!{TERM_CHARACTER})"
    )
    return EntityKind(kind, pattern)


def first_characters(term: Column) -> Column:
    """Generalise a word or number by masking all but its first three characters, as for postcodes."""
    return when(length(term) > 4, concat(substring(term, 1, 3), lit("*")))


@dataclass(frozen=True)
class SanitisationPolicy:
    """The entity kinds to protect, and the maximum disclosure allowed per term.

    A term co-occurs with an entity if a text contains both, at any distance. A few co-occurrences
    do not prove that the term never appears alone, so every term is counted in ``smoothing``
    additional documents without the entity. ``generalise`` returns a term's generalised form, or
    null if it has none.
    """

    kinds: Sequence[EntityKind] = DIRECT_IDENTIFIERS
    max_disclosure: float = 0.9
    smoothing: float = 0.75
    generalise: Callable[[Column], Column] = first_characters


def sanitise(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Add ``personal`` and ``sanitised_text`` to every row, replacing columns of the same name.

    ``personal`` is an array of ``kind``, ``start``, ``end`` and ``replacement``, sorted by kind in
    policy order and then by start. Entity mentions are replaced with a marker for their kind. They
    are followed by spans of kind ``term``: every occurrence of a word that exceeds the disclosure
    limit for an entity in the same document. Such a word is generalised, or redacted if its
    generalised form also exceeds the limit. Words inside a mention are redacted as part of it.
    Documents without entities are unchanged.

    Null and empty texts have no spans and are unchanged; long texts are not truncated. Duplicate
    rows count as separate documents and get the same result. A disclosure equal to the limit is
    allowed. An empty input returns an empty result.
    """
    rows = InputRows(docs)
    text = coalesce(rows["text"], lit(""))
    keyed_df = repartition_if_small(rows.frame).withColumn("text_key", xxhash64(text))
    corpus_df = keyed_df.select("text_key", text.alias("text"))
    mentions_df = _texts_with_entities(corpus_df, policy)
    findings_df = mentions_df.select("text_key", "mentions").join(
        _revealing_forms(corpus_df, mentions_df, policy), "text_key", "left"
    )

    def make_span(kind: Column, match: Column, replacement: Column) -> Column:
        fields = {
            "start": match.start,
            "end": match.end,
            "kind": kind,
            "replacement": replacement,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    def mask_mention(mention: Column) -> Column:
        return make_span(
            mention.kind, mention, format_string("[%s]", upper(mention.kind))
        )

    def sanitise_term(term: Column) -> Column:
        normalised = lower(term.value)
        generalised = policy.generalise(normalised)
        replacement = when(
            _sorted_array_contains(generalised, col("revealing")), REDACTION_MARKER
        ).when(
            _sorted_array_contains(normalised, col("revealing")),
            coalesce(generalised, lit(REDACTION_MARKER)),
        )
        return make_span(lit(REVEALING_TERM_KIND), term, replacement)

    terms = F.filter(
        transform(regex_match_spans(text, TERM_PATTERN), sanitise_term),
        lambda s: isnotnull(s.replacement),
    )
    mentions = transform("mentions", mask_mention)
    span_arrays = mentions, when(
        isnotnull("revealing"), _terms_outside_mentions(terms, mentions)
    )
    sanitised_text = replace_spans(
        rows["text"], sort_array("personal"), lambda s: s.replacement
    )
    result_df = (
        join_lookup(keyed_df, findings_df, ["text_key"])
        .withColumn("personal", flatten(array_compact(array(*span_arrays))))
        .withColumn("sanitised_text", sanitised_text)
    )
    return rows.with_results(result_df, "personal", "sanitised_text")


def term_disclosures(
    docs: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the estimates that ``sanitise`` uses: ``entity``, term ``form`` and ``disclosure``."""
    rows = InputRows(docs)
    text = coalesce(rows["text"], lit(""))
    corpus_df = rows.frame.select(xxhash64(text).alias("text_key"), text.alias("text"))
    entities_df = _explode_entities(_texts_with_entities(corpus_df, policy))
    n_docs = corpus_df.count()
    return _compute_disclosures(
        _entity_term_pairs(corpus_df, entities_df, lit(n_docs), policy), n_docs, policy
    )


def _texts_with_entities(corpus_df: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    """Return one row per distinct text containing an entity, with its ``copies`` and ``mentions``."""
    text = col("text")

    def find_mentions(kind: EntityKind) -> Column:
        valid_matches = F.filter(
            regex_match_spans(text, kind.pattern),
            lambda match: kind.is_valid(match.value),
        )
        return transform(
            valid_matches,
            lambda match: struct(
                lit(kind.name).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
                concat(lit(f"{kind.name}:"), kind.identity(match.value)).alias(
                    "entity"
                ),
            ),
        )

    mentions = flatten(array(*map(find_mentions, policy.kinds)))
    # The generator blocks predicate pushdown, so the patterns are evaluated only once.
    return materialize(
        corpus_df.select("*", explode_outer(array(mentions)).alias("mentions"))
        .filter("size(mentions) > 0")
        .groupBy("text_key")
        .agg(count("*").alias("copies"), first("mentions").alias("mentions"))
    )


def _explode_entities(mentions_df: DataFrame) -> DataFrame:
    """Return one row per text and ``entity``, with the entity's document frequency."""
    entities = explode(array_distinct("mentions.entity")).alias("entity")
    entities_df = mentions_df.select("text_key", "copies", entities)
    totals_df = entities_df.groupBy("entity").agg(F.sum("copies").alias("with_entity"))
    return materialize(join_group_totals(entities_df, totals_df, "entity"))


def _entity_term_pairs(
    corpus_df: DataFrame,
    entities_df: DataFrame,
    max_doc_freq: Column,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Pair each entity with every ``form`` in its text that is in at most ``max_doc_freq`` documents."""
    forms = bind(
        _lowered(regexp_extract_all("text", lit(TERM_PATTERN), 0)),
        lambda terms: array_union(
            terms, transform(terms, lambda t: policy.generalise(t))
        ),
    )
    form = explode_outer(forms).alias("form")
    entities_df = entities_df.withColumn("ceiling", max_doc_freq)
    global_max_doc_freq = entities_df.agg(F.max("ceiling")).first()[0] or 0
    form_counts_df = (
        corpus_df.select(form).groupBy("form").agg(count("*").alias("with_form"))
    )
    texts_df = filter_by_membership(
        corpus_df, entities_df.select("text_key")
    ).dropDuplicates(["text_key"])
    rare_forms_df = form_counts_df.filter(col("with_form") <= global_max_doc_freq)
    text_forms_df = join_group_totals(
        texts_df.select("text_key", form), rare_forms_df, "form"
    )
    candidates_df = materialize(
        text_forms_df.groupBy("text_key").agg(
            collect_list(struct("form", "with_form")).alias("forms")
        )
    )
    eligible_forms = F.filter(
        "forms", lambda candidate: candidate.with_form <= col("ceiling")
    )
    return entities_df.join(candidates_df, "text_key").select(
        "text_key", "copies", "entity", "with_entity", inline(eligible_forms)
    )


def _compute_disclosures(
    pairs_df: DataFrame, n_docs: int, policy: SanitisationPolicy
) -> DataFrame:
    information_content = log(n_docs / col("with_entity"))
    p_entity_given_form = col("with_both") / (col("with_form") + policy.smoothing)
    pmi = log(p_entity_given_form) + information_content
    return (
        pairs_df.groupBy("entity", "with_entity", "form", "with_form")
        .agg(F.sum("copies").alias("with_both"))
        .select(
            "entity", "form", try_divide(pmi, information_content).alias("disclosure")
        )
    )


def _revealing_forms(
    corpus_df: DataFrame, mentions_df: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return each text's sorted forms that exceed the disclosure limit for one of its entities.

    Texts with no such forms are omitted.
    """
    n_docs = corpus_df.count()
    entity_doc_freq = col("with_entity")
    # A more frequent form cannot exceed the limit, even if it is in all of the entity's documents.
    max_doc_freq = ceil(
        entity_doc_freq * F.pow(n_docs / entity_doc_freq, 1 - policy.max_disclosure)
    )
    pairs_df = _entity_term_pairs(
        corpus_df, _explode_entities(mentions_df), max_doc_freq, policy
    )
    exceeds_limit = col("disclosure") > policy.max_disclosure
    revealing_df = materialize(
        _compute_disclosures(pairs_df, n_docs, policy).filter(exceeds_limit)
    )
    return (
        pairs_df.join(revealing_df, ["entity", "form"], "left_semi")
        .groupBy("text_key")
        .agg(sort_array(collect_set("form")).alias("revealing"))
    )


def _sorted_array_contains(value: Column, sorted_array: Column) -> Column:
    """Check whether an ascending array contains a value, using binary search."""

    def binary_search(target: Column) -> Column:
        def step(index: Column, power: Column) -> Column:
            next_index = index + call_function("shiftleft", lit(1), power)
            return when(
                try_element_at(sorted_array, next_index) < target, next_index
            ).otherwise(index)

        powers = sequence(log2(size(sorted_array)).cast("int"), lit(0))
        return get(sorted_array, aggregate(powers, lit(0), step)) == target

    return bind(value, binary_search)


def _terms_outside_mentions(terms: Column, mentions: Column) -> Column:
    """Return the term spans that are not contained in any mention, sorted by start."""

    def tag_spans(spans: Column, is_term: bool) -> Column:
        flag = lit(is_term).alias("is_term")
        return transform(
            spans, lambda s: struct(s.start.alias("start"), flag, s.alias("span"))
        )

    def filter_uncovered(entries: Column) -> Column:
        mention_ends = transform(
            entries, lambda entry: when(entry.is_term, 0).otherwise(entry.span.end)
        )
        return bind(
            prefix_scan(mention_ends, greatest),
            lambda max_ends: F.filter(
                entries, lambda entry, i: entry.span.end > get(max_ends, i)
            ),
        ).span

    return bind(
        sort_array(concat(tag_spans(mentions, False), tag_spans(terms, True))),
        filter_uncovered,
    )


def _lowered(terms: Column) -> Column:
    return array_distinct(transform(array_distinct(terms), lambda term: lower(term)))
