"""Tests for license detection against a brute-force comparison of passages and templates."""

import math
import random
import re

import pytest

from moodmill.errors import InputError
from moodmill.llm import queries
from moodmill.llm.license_templates import GNU_NOTICE, MIT, TEMPLATES
from moodmill.llm.licenses import match_licenses, match_passages, scan_licenses
from tests.handmade import read_rows, collect_sorted_rows
from tests.llm.handmade import EDGE_CASE_TEXTS, prose, table


def extract_bigrams(text):
    normalized = text.lower().replace("licence", "license").replace("https", "http")
    words = re.findall(r"[^\W_]+", normalized)
    return list(zip(words, words[1:]))


def bigrams(text):
    return set(extract_bigrams(text))


def reference_best_dice_scores(text, min_dice):
    """Return each license's best Dice score over all windows starting with one of its bigrams."""
    doc_bigrams = extract_bigrams(text)
    windows = []
    covered = set()
    best_scores = {}
    for license, template in TEMPLATES:
        template_bigrams = extract_bigrams(template)
        is_notice = "\n" not in template
        template_set, max_window = set(template_bigrams), math.ceil(
            (len(template_bigrams) + 1) * (2 - min_dice) / min_dice
        )
        for start in (
            position
            for position, bigram in enumerate(doc_bigrams)
            if bigram in template_set
        ):
            seen, overlap = set(), 0
            for end, bigram in enumerate(
                doc_bigrams[start : start + max_window], start
            ):
                overlap += bigram in template_set and bigram not in seen
                seen.add(bigram)
                size = max(
                    len(seen),
                    len(template_set)
                    * (is_notice and template_bigrams[-1] not in seen),
                )
                if (dice := 2 * overlap / (size + len(template_set))) >= min_dice:
                    adjacent = {
                        *doc_bigrams[max(start - 1, 0) : start],
                        *doc_bigrams[end + 1 : end + 2],
                    }
                    if bigram in template_set and not adjacent & template_set:
                        windows.append((-dice, -overlap, license, end, -start))
                    best_scores[None] = max(best_scores.get(None, 0), dice)
    max_dice = best_scores.pop(None, None)
    for neg_dice, _, license, end, neg_start in sorted(windows):
        if covered.isdisjoint(range(-neg_start, end + 1)):
            covered.update(range(-neg_start, end + 1))
            best_scores.setdefault(license, -neg_dice)
    assert max(best_scores.values(), default=None) == max_dice
    return best_scores


@pytest.mark.parametrize("min_dice", [0.5, 0.8, 1.0])
def test_pruning_preserves_all_matches(spark, min_dice):
    rng = random.Random(1)
    docs = []
    expected_passages = []
    expected_licenses = []
    template_sets = [(license, bigrams(text)) for license, text in TEMPLATES]
    for doc_id in range(600):
        words, noise_rate = (
            re.findall(r"\w+", rng.choice(TEMPLATES[: 9 + doc_id])[1]),
            rng.random() / 4,
        )
        sampled_words = [word for word in words if rng.random() > noise_rate]
        text = " ".join([*sampled_words, prose(doc_id, int(noise_rate * len(words)))])
        doc_set = bigrams(text)
        best = min(
            (-2 * len(doc_set & other) / (len(doc_set) + len(other)), name)
            for name, other in template_sets
        )
        docs.append((doc_id, text))
        scores = reference_best_dice_scores(text, min_dice)
        if -best[0] >= min_dice:
            expected_passages.append((doc_id, best[1], -best[0]))
            scores[best[1]] = max(scores.get(best[1], 0), -best[0])
        expected_licenses += [(doc_id, *match) for match in sorted(scores.items())]
    assert 50 < len(expected_passages) < len(docs)
    docs = table(spark, "documents", docs)
    assert (
        collect_sorted_rows(match_passages(docs, min_dice=min_dice))
        == expected_passages
    )
    assert (
        collect_sorted_rows(match_licenses(docs, min_dice=min_dice))
        == expected_licenses
    )


@pytest.mark.parametrize("inside, around", [("\n", "\n"), (" ", ". "), (" ", " ")])
def test_detects_licenses_regardless_of_delimiters(spark, inside, around):
    texts = [
        around.join(
            [prose(1, 200), inside.join(text.rstrip(".").split("\n\n")), prose(2, 200)]
        )
        for _, text in TEMPLATES
    ]
    docs_df = table(
        spark, "documents", enumerate(text.replace("\n", inside) for text in texts)
    )
    assert collect_sorted_rows(scan_licenses(docs_df)) == [
        (doc_id, license, 1.0, [license])
        for doc_id, (license, _) in enumerate(TEMPLATES)
    ]


def test_handles_adjacent_truncated_and_unknown_licenses_on_one_line(spark):
    gpl2, gpl3 = (
        GNU_NOTICE.format(kind="General", version=version) for version in (2, 3)
    )
    cases = [
        (
            f"{gpl2} {gpl3.replace('program', 'tool')} {MIT}",
            ["GPL-2.0", "GPL-3.0", "MIT"],
        ),
        (" ".join(MIT.split()[:120]), ["MIT"]),
        ("released under the Apache License Version 1.1", []),
        ("this work is licensed under the terms below", []),
        ("all rights reserved and so on and on " * 5_000, ["All-Rights-Reserved"]),
    ]
    texts = (
        " ".join([prose(1, 200), *text.split(), prose(2, 200)]) for text, _ in cases
    )
    result_df = scan_licenses(table(spark, "documents", enumerate(texts)))
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        licenses for _, licenses in cases
    ]


def test_detects_licenses_embedded_in_longer_texts(spark):
    # Synthetic source file with a fictitious copyright holder.
    header = re.sub("(?m)^", "# ", f"Copyright 2020 Some One\n\n{MIT}")
    filler = prose(1, 200_000)
    docs = [
        (1, f"{header}\n\n{filler}"),
        (
            2,
            f"{filler}. RELEASED under the MIT licence! More words.\r\n(c) All rights reserved",
        ),
        (3, "Licensed under CC BY-NC 4.0."),
        (3, None),
        (4, "She was released under the terms of her contract with MIT."),
        (None, "All rights reserved."),
        *enumerate(EDGE_CASE_TEXTS, 5),
    ]
    assert collect_sorted_rows(scan_licenses(table(spark, "documents", docs))) == [
        (None, None, None, []),
        (1, "MIT", 1.0, ["MIT"]),
        (2, "MIT", 1.0, ["All-Rights-Reserved", "MIT"]),
        *[(3, "CC-BY-NC-4.0", 1.0, ["CC-BY-NC-4.0"])] * 2,
        *((doc_id, None, None, []) for doc_id in range(4, 5 + len(EDGE_CASE_TEXTS))),
    ]


def test_distinguishes_related_licenses(spark):
    cc_notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    lgpl_notice = GNU_NOTICE.format(kind="Lesser General", version=2.1).replace(
        "program", "library"
    )
    notices = {
        "AGPL-3.0": GNU_NOTICE.format(kind="Affero General", version=3),
        "LGPL-2.1": lgpl_notice,
        "GPL-2.0": "// SPDX-License-Identifier: GPL-2.0-only",
        "MIT": "# SPDX-License-Identifier: MIT",
        None: "# SPDX-License-Identifier: Unheard",
        "CC-BY-4.0": cc_notice.format("Attribution"),
        "CC-BY-NC-SA-4.0": cc_notice.format("Attribution-NonCommercial-ShareAlike"),
    }
    docs = enumerate(f"{notice}\n\n{prose(1, 300)}" for notice in notices.values())
    result_df = scan_licenses(table(spark, "documents", docs))
    assert [row[-1] for row in collect_sorted_rows(result_df)] == [
        [name] if name else [] for name in notices
    ]


def test_scans_sample_corpus_without_python_udfs(spark, sample_dir, capsys):
    notice_pattern = re.compile(
        "(?im)^(all rights reserved|.*(licensed|released) under .*)\\.$"
    )
    docs = read_rows(sample_dir, "documents")
    result_df = queries.document_licenses(spark, sample_dir)
    has_license = {
        doc_id: bool(licenses)
        for doc_id, *_, licenses in collect_sorted_rows(result_df)
    }
    assert has_license == {
        doc["doc_id"]: bool(notice_pattern.search(doc["text"])) for doc in docs
    }
    result_df.explain()
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|RDD", capsys.readouterr().out
    )


@pytest.mark.parametrize("options", [{"templates": [("X", "word")]}, {"min_dice": 0}])
def test_rejects_invalid_options(spark, options):
    with pytest.raises(InputError):
        scan_licenses(table(spark, "documents", []), **options)
