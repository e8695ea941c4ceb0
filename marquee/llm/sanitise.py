"""Removing personal identifiers, and the words that would give them away.

Masking an address is not enough if the name beside it occurs nowhere else. With probabilities
taken as shares of all documents, an entity c holds IC(c) = -log p(c) of information, and a term t
discloses PMI(c; t) = log(p(c, t) / (p(c) p(t))) of it. A term is *revealing* if that reaches
IC(c) / strictness (Sánchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). In the documents that mention c, a revealing word is replaced by a more
general form, or removed if that form is revealing too. Other documents are left as they are.

Only built-in functions are used. A term occurs with an entity wherever in a document the two stand.
Three things keep the pairs few without changing the result: copies of a text are counted before
anything else, entities that stand in just the same texts are judged as one, and a term is paired
with an entity only if it is rare enough to reveal it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.expressions import (
    WORD_PATTERN,
    let,
    make_passthrough_aliases,
    prefix_scan,
    substrings,
    text_or_empty,
)
from marquee.llm.identifiers import IDENTIFIER_TYPES, EntityType, matches, find_mentions
from marquee.operators.skew import prepare_for_skew_join
from marquee.sources.scratch import Scratch, checkpointed

TERM_KIND = "term"
REDACTION_MARKER = "[REMOVED]"

_EPSILON = 1e-9


def initial_letters(word: Column) -> Column:
    """Generalises a word to all that begin like it, which needs no taxonomy of its language."""
    return F.concat(F.substring(word, 1, 2), F.lit("*"))


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected, and how strictly.

    Attributes:
        kinds: The protected entities. `identifiers.listed` makes a kind of names or phrases.
        strictness: 1 sanitises only terms that identify an entity outright; more is stricter.
        generalise: The broader form of a word in lower case.
    """

    kinds: Sequence[EntityType] = IDENTIFIER_TYPES
    strictness: float = 1.25
    generalise: Callable[[Column], Column] = initial_letters


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _has_mentions(policy: RedactionPolicy) -> Column:
    return F.size(find_mentions(text_or_empty(), policy.kinds)) > 0


def _explode_terms(policy: RedactionPolicy) -> Column:
    """A row for each distinct `term` of a `text`: its words and their broader forms."""
    forms = let(
        F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)),
        lambda own: F.array_union(
            own, F.transform(own, lambda word: policy.generalise(word))
        ),
    )
    return F.explode(forms).alias("term")


class _CooccurrenceStats:
    """The distinct `texts` that mention an entity, and the terms in them that could reveal one.

    Entities that stand in just the same texts form a *group*, and have all counts in common. A long
    list of addresses is thus paired with its words once, and not once for each address.
    """

    def __init__(self, documents: DataFrame, policy: RedactionPolicy, scratch: Scratch):
        self._policy = policy
        self._corpus = documents.select(text_or_empty().alias("text"))
        counted = self._corpus.filter(_has_mentions(policy)).groupBy("text").count()
        self.texts = scratch.save(
            counted.select(
                F.monotonically_increasing_id().alias("text_id"),
                F.col("count").alias("copies"),
                "text",
                find_mentions(F.col("text"), policy.kinds).alias("mentions"),
            )
        )
        entity = F.explode(F.array_distinct("mentions.entity")).alias("entity")
        mentioned = self.texts.select("text_id", "copies", entity)
        fingerprint = (
            F.hex(F.bit_xor(F.xxhash64(F.lit(seed), "text_id"))) for seed in range(2)
        )
        self._entities = mentioned.groupBy("entity").agg(
            F.concat_ws(":", *fingerprint).alias("group"),
            F.sum("copies").alias("with_entity"),
        )
        grouped = mentioned.join(prepare_for_skew_join(self._entities), "entity")
        groups = scratch.save(grouped.drop("entity").distinct())
        self._total = F.lit(float(self._corpus.count()))
        self._pairs = scratch.save(self._possible_pairs(groups))

    def _bits(self, together: Column, with_entity: Column) -> tuple[Column, Column]:
        """What a term in `with_term` documents discloses of an entity, and what that holds."""
        information = F.log2(self._total / with_entity)
        return information + F.log2(together / F.col("with_term")), information

    def _reveals(self, together: Column, with_entity: Column) -> Column:
        disclosed, information = self._bits(together, with_entity)
        limit = F.greatest(
            information / self._policy.strictness - _EPSILON, F.lit(_EPSILON)
        )
        return disclosed >= limit

    def _term_counts(self) -> DataFrame:
        """In how many of all documents each word and each broader form occurs."""
        each = self._corpus.select(_explode_terms(self._policy))
        return each.groupBy("term").agg(F.count("*").alias("with_term"))

    def _possible_pairs(self, groups: DataFrame) -> DataFrame:
        """Each text's groups, with those of its terms that are rare enough to reveal them.

        A term discloses the most if it is in all of an entity's documents. One that fails even so
        for the most common entity fails for all, and is left out before any pair is made.
        """
        with_entity = F.col("with_entity")
        most = F.lit(groups.agg(F.max(with_entity)).first()[0] or 1)
        rare = self._term_counts().filter(self._reveals(most, most))
        terms = self.texts.select("text_id", _explode_terms(self._policy)).join(
            prepare_for_skew_join(rare), "term"
        )
        return terms.join(groups, "text_id").filter(
            self._reveals(with_entity, with_entity)
        )

    def _revealing(self) -> DataFrame:
        """Each `group` and `term` that reveals it, with their counts of documents."""
        joint = self._pairs.groupBy("group", "term", "with_entity", "with_term").agg(
            F.sum("copies").alias("together")
        )
        return joint.filter(self._reveals(F.col("together"), F.col("with_entity")))

    def revealing_terms(self) -> DataFrame:
        disclosed, information = self._bits(F.col("together"), F.col("with_entity"))
        counts = self._revealing().join(
            self._entities.select("group", "entity"), "group"
        )
        return counts.select(
            "entity",
            "term",
            disclosed.alias("disclosed_bits"),
            information.alias("entity_bits"),
        )

    def revealing_by_text(self) -> DataFrame:
        """Each `text_id` and `term` in that text that reveals one of its entities."""
        guilty = self._pairs.join(self._revealing(), ["group", "term"], "left_semi")
        return guilty.select("text_id", "term").distinct()


def revealing_terms(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Each `term` that reveals an `entity`, with `disclosed_bits` out of `entity_bits`."""
    with Scratch(documents.sparkSession) as scratch:
        return checkpointed(
            _CooccurrenceStats(documents, policy, scratch).revealing_terms()
        )


def _find_revealing_words(
    evidence: _CooccurrenceStats, policy: RedactionPolicy, scratch: Scratch
) -> DataFrame:
    """Each word that reveals an entity of its own text, and whether its `broader` form does too."""
    revealing = scratch.save(evidence.revealing_by_text())
    texts = evidence.texts.join(
        revealing.select("text_id").distinct(), "text_id", "left_semi"
    )
    word = F.lower("value")
    terms = (
        texts.select("text_id", F.inline(matches(F.col("text"), WORD_PATTERN)))
        .withColumns({"word": word, "broader": policy.generalise(word)})
        .select("*", F.posexplode(F.array("word", "broader")).alias("breadth", "term"))
    )
    guilty = terms.join(
        revealing.hint("shuffle_hash"), ["text_id", "term"], "left_semi"
    )
    words = guilty.groupBy("text_id", "start", "end", "broader").agg(
        (F.min("breadth") == 0).alias("reveals"),
        (F.max("breadth") == 1).alias("broader_reveals"),
    )
    return words.filter("reveals")


def _preceding_max_ends(spans: Column) -> Column:
    """For each of some sorted spans, and for what follows them, how far the earlier ones reach."""
    ends = F.array_prepend(F.transform(spans, lambda span: span["end"]), 0)
    return prefix_scan(ends, F.greatest)


def _find_spans_by_text(documents: DataFrame, policy: RedactionPolicy) -> DataFrame:
    """The `digest` and sorted `spans` of each distinct text that has any."""

    def masked(mention: Column) -> Column:
        label = F.concat(F.lit("["), F.upper(mention["kind"]), F.lit("]"))
        return mention.dropFields("entity").withField("replacement", label)

    def uncovered(spans: Column) -> Column:
        return let(
            _preceding_max_ends(spans),
            lambda far: F.filter(
                spans, lambda s, i: (s["kind"] != TERM_KIND) | (s["end"] > far[i])
            ),
        )

    with Scratch(documents.sparkSession) as scratch:
        evidence = _CooccurrenceStats(documents, policy, scratch)
        words = _find_revealing_words(evidence, policy, scratch)
        safe_form = F.when(~F.col("broader_reveals"), F.col("broader"))
        span = F.struct(
            "start",
            F.lit(len(policy.kinds)).alias("rank"),
            "end",
            F.lit(TERM_KIND).alias("kind"),
            F.coalesce(safe_form, F.lit(REDACTION_MARKER)).alias("replacement"),
        )
        added = words.groupBy("text_id").agg(F.collect_list(span).alias("added"))
        both = F.concat(F.transform("mentions", masked), F.coalesce("added", F.array()))
        spans = F.transform(
            let(F.sort_array(both), uncovered), lambda s: s.dropFields("rank")
        )
        texts = evidence.texts.withColumn("digest", _digest(F.col("text")))
        found = texts.join(added, "text_id", "left").select(
            "digest", spans.alias("spans")
        )
        return checkpointed(found)


def find_personal_data(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """The `doc_id` of every row, and the `spans` of its `text` that must go.

    A span has `start` and `end` (code points, the end exclusive), `kind` and `replacement`. Spans
    are sorted by start, then by the policy's order of kinds, with revealing words last as kind
    `term`. Mentions of different kinds may overlap. Null and empty texts have no spans. Repeated
    rows count in every probability. Ids may be null or repeated, other columns are ignored, and an
    empty table gives an empty result.
    """
    digests = documents.select("doc_id", _digest(text_or_empty()).alias("digest"))
    found = digests.join(_find_spans_by_text(documents, policy), "digest", "left")
    return found.select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def replace_spans(text: Column, spans: Column) -> Column:
    """A text with its sorted spans replaced. A span inside earlier ones leaves no second mark."""

    def assembled(reached: Column) -> Column:
        def gap(start: Column, following: Column) -> Column:
            end = F.greatest(start, F.coalesce(following["start"], F.length(text)))
            return F.struct(start.alias("start"), end.alias("end"))

        gaps = substrings(text, F.zip_with(reached, spans, gap))
        marks = F.transform(
            spans, lambda s, i: F.when(s["end"] > reached[i], s["replacement"])
        )
        return F.array_join(
            F.zip_with(gaps, marks, lambda a, b: F.concat_ws("", a, b)), ""
        )

    return let(_preceding_max_ends(spans), assembled)


def sanitise(
    documents: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """All rows and columns, with the spans of `find_personal_data` replaced in `text`.

    Only documents that mention an entity are shuffled. A null text stays null.
    """
    aliases = make_passthrough_aliases(documents.columns)
    rows = documents.toDF(*aliases)
    marked = rows.filter(_has_mentions(policy)).withColumn(
        "digest", _digest(F.col("text"))
    )
    placed = marked.join(
        _find_spans_by_text(documents, policy).hint("shuffle_hash"), "digest"
    )
    cleaned = placed.withColumn(
        "text", replace_spans(F.col("text"), F.col("spans"))
    ).select(*aliases)
    return rows.filter(~_has_mentions(policy)).union(cleaned).toDF(*documents.columns)
