"""Licence detection using the Dice coefficient of word bigrams.

A licence is usually a small part of a document, so templates are compared with *passages*: the full
text, and runs of consecutive sentences, lines or paragraphs whose first and last segments have a
template bigram. Sets of a and b bigrams can reach a coefficient t only if
t / (2 - t) <= a / b <= (2 - t) / t, so a size filter prunes most templates before any comparison.
The same bound limits run length: a run grows, over any number of segments, until it is too large
for every template.

The scan is a single expression of built-in functions with the templates inlined as literals, so it
needs no shuffle or join.
"""

from __future__ import annotations

import json
import math
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.expressions import WORD_PATTERN, let, text_or_empty
from marquee.llm.licence_templates import TEMPLATES

# Spellings that licence texts use interchangeably.
_SPELLING_REPLACEMENTS = {"licence": "license", "https": "http", " & ": " and "}

_SENTENCE_END = r"(?<=[.!?])\s|\n"
_LINE_END = r"\n"
_PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*+\n"

_EPSILON = 1e-9

_RUNS_SCHEMA = "array<array<string>>"
_MATCHES_SCHEMA = "array<struct<dice: double, size: int, license: string>>"


def _words(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _SPELLING_REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _bigrams(words: Column) -> Column:
    def pair_adjacent(tokens: Column) -> Column:
        next_tokens = F.slice(tokens, 2, F.size(tokens))
        return F.transform(
            next_tokens, lambda token, i: F.concat(tokens[i], F.lit(" "), token)
        )

    return let(words, pair_adjacent)


def _contains_any_bigram(words: Column, bigrams: Collection[str]) -> Column:
    return F.exists(_bigrams(words), lambda bigram: bigram.isin(sorted(bigrams)))


def _unambiguous_best_match(matches: Column) -> Column:
    """Return the first of the sorted matches, or null if a different licence has the same score."""
    best = F.get(matches, 0)
    is_tied = F.exists(
        matches,
        lambda m: (m["dice"] == best["dice"]) & (m["license"] != best["license"]),
    )
    return F.when(~is_tied, best)


def _best_match_per_licence(matches: Column) -> Column:
    """Return the best match for each licence, by descending score and then template size."""

    def deduplicate(ranked: Column) -> Column:
        names = ranked["license"]
        return F.filter(
            ranked, lambda m, i: F.array_position(names, m["license"]) == i + 1
        )

    return let(F.sort_array(matches, asc=False), deduplicate)


class _TemplateIndex:
    """Bigram sets of the templates, normalised with the same expression as the documents."""

    def __init__(
        self, spark: SparkSession, texts: Sequence[tuple[str, str]], threshold: float
    ):
        self._threshold = threshold
        self._least_ratio = threshold / (2 - threshold) - _EPSILON
        template_pairs = F.from_json(
            F.lit(json.dumps(list(texts))), "array<array<string>>"
        )
        pair = F.col("pair")
        templates_df = spark.range(1, numPartitions=1).select(
            F.explode(template_pairs).alias("pair")
        )
        bigram_sets = templates_df.select(
            pair[0], F.array_distinct(_bigrams(_words(pair[1])))
        ).collect()
        entries = [
            {"license": name, "bigrams": bigrams}
            for name, bigrams in bigram_sets
            if bigrams
        ]
        schema = "array<struct<license: string, bigrams: array<string>>>"
        self._entries = F.from_json(F.lit(json.dumps(entries)), schema)
        self._largest = max((len(entry["bigrams"]) for entry in entries), default=0)
        self.known, self.cues = set(), set()
        for entry in entries:
            # Prefix filter: a match can omit at most `max_missing` of the template's bigrams, so
            # it must contain at least one of the first `max_missing + 1`.
            longest_first = sorted(entry["bigrams"], key=len, reverse=True)
            max_missing = len(longest_first) - math.ceil(
                self._least_ratio * len(longest_first)
            )
            self.cues.update(longest_first[: max_missing + 1])
            self.known.update(longest_first)

    def small_enough(self, bigrams: Column) -> Column:
        """Check whether a bigram set is within the size bound of the largest template."""
        return self._least_ratio * F.size(bigrams) <= self._largest

    def best_match(self, bigrams: Column) -> Column:
        """Return the best match (`dice`, `size`, `license`), or null if tied or below threshold."""

        def passes_size_filter(entry: Column) -> Column:
            sizes = F.size(bigrams), F.size(entry["bigrams"])
            return F.least(*sizes) >= self._least_ratio * F.greatest(*sizes)

        def score_template(entry: Column) -> Column:
            size = F.size(entry["bigrams"])
            n_shared = F.size(F.array_intersect(bigrams, entry["bigrams"]))
            dice = (2 * n_shared / (F.size(bigrams) + size)).alias("dice")
            return F.struct(dice, size.alias("size"), entry["license"].alias("license"))

        scored = F.transform(
            F.filter(self._entries, passes_size_filter), score_template
        )
        matches = F.filter(scored, lambda match: match["dice"] >= self._threshold)
        return let(F.sort_array(matches, asc=False), _unambiguous_best_match)


def _segmentations(text: Column) -> Column:
    """Tokenise a text by sentence, by line, by paragraph and as a whole; drop empty segments."""

    def tokenise_segments(segments: Column) -> Column:
        return F.filter(F.transform(segments, _words), lambda words: F.size(words) > 0)

    splits = [
        F.split(text, delimiter)
        for delimiter in (_SENTENCE_END, _LINE_END, _PARAGRAPH_END)
    ]
    return F.array_distinct(
        F.transform(F.array(*splits, F.array(text)), tokenise_segments)
    )


def _segment_bigrams(segments: Column, template_bigrams: Collection[str]) -> Column:
    """Return the bigrams and run boundary flags of each segment.

    `own` holds the segment's bigrams and `onward` the bigram that spans into the next segment.
    `opens` and `closes` indicate whether a run may start or end at the segment.
    """

    def is_template_bigram(bigram: Column) -> Column:
        return F.coalesce(bigram.isin(sorted(template_bigrams)), F.lit(False))

    def boundary_bigram(i: Column) -> Column:
        last_word = F.element_at(F.get(segments, i), -1)
        return F.concat(last_word, F.lit(" "), F.get(segments, i + 1)[0])

    def annotate_segment(inner_bigrams: Column, i: Column) -> Column:
        bigram_groups = F.array(
            F.array(boundary_bigram(i - 1)), inner_bigrams, F.array(boundary_bigram(i))
        )
        return let(
            F.transform(
                bigram_groups, lambda bigrams: F.exists(bigrams, is_template_bigram)
            ),
            lambda has_match: F.struct(
                inner_bigrams.alias("own"),
                boundary_bigram(i).alias("onward"),
                (has_match[1] | has_match[2]).alias("opens"),
                (has_match[0] | has_match[1]).alias("closes"),
            ),
        )

    return F.transform(
        F.transform(segments, lambda words: F.array_distinct(_bigrams(words))),
        annotate_segment,
    )


def _match_segment_runs(segments: Column, templates: _TemplateIndex) -> Column:
    """Return the best match for each licence across all runs of consecutive segments.

    Segments are folded in reverse, tracking the bigram sets of the runs that start at the current
    segment. Each set is a superset of the previous one, so sets of equal size are identical and are
    deduplicated. The size bound therefore also limits the number of sets, which keeps the work
    linear even for repetitive text.
    """

    def make_state(runs: Column, best_matches: Column) -> Column:
        return F.struct(runs.alias("runs"), best_matches.alias("found"))

    def prune_runs(runs: Column) -> Column:
        def is_distinct(run: Column, i: Column) -> Column:
            return (i == 0) | (F.size(run) > F.size(F.get(runs, i - 1)))

        return F.filter(
            runs, lambda run, i: is_distinct(run, i) & templates.small_enough(run)
        )

    def merge_segment(acc: Column, segment: Column) -> Column:
        def score_runs(runs: Column) -> Column:
            matches = F.array_compact(F.transform(runs, templates.best_match))
            best_matches = _best_match_per_licence(F.concat(acc["found"], matches))
            return make_state(
                runs, F.when(segment["opens"], best_matches).otherwise(acc["found"])
            )

        prefix_bigrams = F.array_append(segment["own"], segment["onward"])
        extended_runs = F.transform(
            acc["runs"], lambda run: F.array_union(prefix_bigrams, run)
        )
        new_run = F.when(segment["closes"], F.array(segment["own"])).otherwise(
            F.array()
        )
        return let(let(F.concat(new_run, extended_runs), prune_runs), score_runs)

    initial_state = make_state(
        F.array().cast(_RUNS_SCHEMA), F.array().cast(_MATCHES_SCHEMA)
    )
    return F.aggregate(
        F.reverse(_segment_bigrams(segments, templates.known)),
        initial_state,
        merge_segment,
    )["found"]


def scan_licences(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Detect the licences in each row's `text`.

    Matching ignores case, punctuation, whitespace and comment markers. A passage whose best score
    is tied between two licences matches neither. Null, empty and single-word texts have no matches.
    Each input row gives one output row, regardless of its id. Other columns are ignored, and empty
    input gives an empty result.

    Args:
        templates: (licence name, text) pairs. They are embedded in the query plan.
        threshold: Minimum Dice coefficient for a match, in (0, 1].

    Returns:
        `doc_id`; `licenses`, each detected `license` with its best `dice`, by descending score and
        then template size; and the top match as `license` and `dice`, or nulls if there is none.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and not above 1")
    index = _TemplateIndex(documents.sparkSession, templates, threshold)
    text = text_or_empty()
    matches = F.transform(
        _segmentations(text), lambda segments: _match_segment_runs(segments, index)
    )
    best_matches = F.transform(
        _best_match_per_licence(F.flatten(matches)),
        lambda match: F.struct(
            match["license"].alias("license"), match["dice"].alias("dice")
        ),
    )
    detected = F.when(
        _contains_any_bigram(_words(text), index.cues), best_matches
    ).otherwise(F.array())
    top_match = F.get("licenses", 0)
    return documents.select("doc_id", detected.alias("licenses")).select(
        "doc_id",
        top_match["license"].alias("license"),
        top_match["dice"].alias("dice"),
        "licenses",
    )
