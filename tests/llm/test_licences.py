from __future__ import annotations

import textwrap

import pytest

from marquee.llm.licence_templates import TEMPLATES
from marquee.llm.licences import scan_licences
from tests.llm.corpus import (
    assert_no_python_udfs,
    make_documents_df,
    apply_random_edits,
    prose,
    split_words,
)
from tests.support import collect_rows

FULL_TEXTS = dict(TEMPLATES[:11])


def bigrams(text: str) -> set:
    words = split_words(text)
    return set(zip(words, words[1:]))


def test_each_template_matches_its_own_licence(spark):
    result_df = scan_licences(make_documents_df(spark, [text for _, text in TEMPLATES]))
    expected = [(n, licence, 1) for n, (licence, _) in enumerate(TEMPLATES)]
    assert collect_rows(result_df, "doc_id", "license", "dice") == expected


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruned_scan_matches_brute_force(spark, threshold):
    templates = [(f"size {size}", prose(size, size)) for size in (2, 6, 11, 30, 90)]
    texts = [
        " ".join(
            [
                *apply_random_edits(text, n, n % 3).split()[n % 5 * len(text) // 60 :],
                prose(n, n % 7 * 2),
            ]
        )
        for _, text in templates
        for n in range(60)
    ]
    expected = []
    for n, doc_bigrams in enumerate(map(bigrams, texts)):
        template_bigrams = [(name, bigrams(text)) for name, text in templates]
        dice, name = max(
            (2 * len(doc_bigrams & s) / (len(doc_bigrams) + len(s)), name)
            for name, s in template_bigrams
        )
        expected.append((n, name, dice) if dice >= threshold else (n, None, None))
    result_df = scan_licences(make_documents_df(spark, texts), templates, threshold)
    assert collect_rows(result_df, "doc_id", "license", "dice") == expected
    assert 30 < sum(name is not None for _, name, _ in expected) < 270


def test_detects_licences_embedded_in_other_text(spark, capsys):
    comment = textwrap.indent(FULL_TEXTS["BSD-3-Clause"], " * ", lambda _: True)
    texts = [
        "\n\n".join(
            [prose(1, 500), apply_random_edits(FULL_TEXTS["MIT"], 0, 3), prose(2, 500)]
        ),
        f"/*\n{comment}\n */\n\n{prose(3, 2000)}",
        f"{prose(4, 100_000)}. RELEASED under the mit licence! {prose(5, 30)}\nAll rights reserved",
        "Licensed under the GNU General Public License",
        "They were licensed under the old law to sell all rights of way.",
    ]
    result_df = scan_licences(make_documents_df(spark, texts))
    expected = [
        ["MIT"],
        ["BSD-3-Clause"],
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        [],
        [],
    ]
    assert collect_rows(result_df, "doc_id", "licenses.license") == list(
        enumerate(expected)
    )
    assert_no_python_udfs(result_df, capsys)


def test_line_wrapped_licences_match_in_full_between_unrelated_lines(spark):
    cases = [("BSD-3-Clause", 80), ("BSD-2-Clause", 72), ("MIT", 72), ("MPL-2.0", 1)]
    texts = []
    for name, width in cases:
        lines = textwrap.wrap(FULL_TEXTS[name], width, break_long_words=False)
        texts.append("\n".join([prose(1, 300), *lines, prose(2, 300)]))
    actual = collect_rows(
        scan_licences(make_documents_df(spark, texts)), "doc_id", "license", "dice"
    )
    assert actual == [(n, name, 1) for n, (name, _) in enumerate(cases)]


def test_line_run_is_limited_only_by_distinct_bigram_count(spark):
    words = [f"w{n}" for n in range(41)]
    fillers = [
        ["w19 w20"] * 5000,
        *([f"x{n}" for n in range(size)] for size in (19, 20)),
    ]
    passages = ["\n".join([*words[:21], *filler, *words[20:]]) for filler in fillers]
    texts = [f"{prose(1, 300)}\n{passage}\n{prose(2, 300)}" for passage in passages]
    result_df = scan_licences(
        make_documents_df(spark, texts), [("numbered", " ".join(words))]
    )
    assert collect_rows(result_df, "doc_id", "dice") == [
        (0, 80 / 82),
        (1, 0.8),
        (2, None),
    ]


def test_handles_null_empty_and_duplicate_inputs(spark):
    notice = "Licensed under CC BY 4.0"
    docs_df = make_documents_df(
        spark, [None, "", "MIT", notice, notice], [None, 1, 2, 3, 3]
    )
    expected = [(None, None), (1, None), (2, None), (3, "CC-BY-4.0"), (3, "CC-BY-4.0")]
    assert collect_rows(scan_licences(docs_df), "doc_id", "license") == expected
    assert (
        scan_licences(docs_df, templates=[]).filter("size(licenses) = 0").count() == 5
    )
    assert scan_licences(make_documents_df(spark, [])).count() == 0
