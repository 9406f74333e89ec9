"""Test license scanning against brute-force shingle containment."""

import random
import re

import pytest

from lendspark.llm import licenses, queries
from lendspark.llm.license_templates import TEMPLATES, LicenseTemplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_worker,
    read_corpus_texts,
)
from tests.support import collect_by_key, collect_records

LICENSE_NOTICE_CASES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "ALL RIGHTS\n RESERVED": (["All-Rights-Reserved"], "proprietary"),
    "Licensed under CC BY-NC 4.0.": (["CC-BY-NC-4.0"], "restricted"),
    "Licensed under CC BY-NC-SA 4.0.": (["CC-BY-NC-SA-4.0"], "restricted"),
    "Licensed under the Apache License, Version 2.0.": (["Apache-2.0"], "permissive"),
    "the GNU General Public License, version 3.": (["GPL-3.0"], "copyleft"),
    "CC BY 4.0 or GNU General Public License version 2": (
        ["CC-BY-4.0", "GPL-2.0"],
        "copyleft",
    ),
    "He reserved all the rights to a driving license at MIT.": ([], None),
}


def tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def containment(template, passage):
    template_shingles, passage_shingles = (
        {*zip(words, words[1:], words[2:])} for words in (template, passage)
    )
    return len(template_shingles & passage_shingles) / len(template_shingles)


def test_detects_notices_at_every_offset_without_false_positives(spark):
    rows = [
        (
            len(LICENSE_NOTICE_CASES) * offset + case_index,
            f"{generate_text(0, offset)} {notice} {generate_text(1, offset % 3 * 7)}",
        )
        for offset in range(14)
        for case_index, notice in enumerate(LICENSE_NOTICE_CASES)
    ]

    scanned = collect_records(
        licenses.scan_licenses(create_documents_df(spark, rows)).orderBy("doc_id")
    )

    assert [(row["licenses"], row["license_terms"]) for row in scanned] == [
        *LICENSE_NOTICE_CASES.values()
    ] * 14


def test_matches_agree_with_exact_containment_for_edited_templates(spark):
    texts = []
    for seed in range(240):
        rng = random.Random(seed)
        notice = tokens(TEMPLATES[seed % len(TEMPLATES)].text)
        for _ in range(rng.randint(0, 2)):
            edit_pos = rng.randrange(len(notice))
            notice[edit_pos : edit_pos + rng.randint(0, 1)] = ["edited"]
        texts.append(
            " ".join(
                [
                    generate_text(seed, rng.randint(0, 150)),
                    *notice,
                    generate_text(seed, 30),
                ]
            )
        )

    for row in collect_records(
        licenses.scan_licenses(create_documents_df(spark, texts))
    ):
        doc_tokens = tokens(row["text"])
        exact_scores = {
            n: containment(tokens(t.text), doc_tokens) for n, t in enumerate(TEMPLATES)
        }
        actual = {
            match["template"]: match["containment"] for match in row["license_matches"]
        }
        assert actual == {
            template_id: score
            for template_id, score in exact_scores.items()
            if score >= 0.8
        }
        for match in row["license_matches"]:
            passage = doc_tokens[match["first_word"] : match["last_word"] + 1]
            template = tokens(TEMPLATES[match["template"]].text)
            assert containment(template, passage) == match["containment"]


def test_widely_separated_shingles_do_not_match(spark):
    text = f"under the MIT {generate_text(0, 200)} the MIT License"

    assert (
        collect_records(licenses.scan_licenses(create_documents_df(spark, [text])))[0][
            "licenses"
        ]
        == []
    )


def test_header_matching_multiple_versions_reports_only_its_own_license(spark):
    headers = {
        t.text: [t.license]
        for t in TEMPLATES
        if t.text.startswith("you can redistribute")
    }

    scanned = collect_records(
        licenses.scan_licenses(create_documents_df(spark, list(headers)))
    )

    assert {row["text"]: row["licenses"] for row in scanned} == headers
    assert all(len(row["license_matches"]) > 1 for row in scanned)


@pytest.mark.parametrize("band_rows", [1, 2])
def test_lsh_bands_respect_miss_probability_for_shortest_template(spark, band_rows):
    settings = licenses.ScanSettings(miss_probability=0.25, band_rows=band_rows)
    templates = [
        LicenseTemplate(f"L{n}", "permissive", f"made up {n}") for n in range(200)
    ]
    texts = [
        f"{generate_text(n, 20 + n % 6)} made up {n} {generate_text(-n, 20)}"
        for n in range(200)
    ]

    scanned = collect_records(
        licenses.scan_licenses(create_documents_df(spark, texts), templates, settings)
    )

    assert (1 - settings.band_collision) ** settings.bands <= 0.25
    assert 0 < sum(row["licenses"] != [f"L{row['doc_id']}"] for row in scanned) <= 60


def test_edge_case_texts_do_not_match_and_long_text_is_fully_scanned(spark):
    notice_row = (None, f"{generate_text(0, 80_000)} All rights reserved")

    scanned = collect_records(
        licenses.scan_licenses(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, notice_row, notice_row])
        )
    )

    assert len(scanned) == len(EDGE_CASE_TEXTS) + 2
    assert all(bool(row["licenses"]) == (row["doc_id"] is None) for row in scanned)


def test_query_finds_all_sample_notices_without_python_workers(spark, sample):
    result_df = queries.license_scan(spark, sample)

    expected_ids = {
        n
        for n, text in read_corpus_texts(sample).items()
        if re.search("Licens|rights res", text)
    }
    assert {
        n for n, row in collect_by_key(result_df, "doc_id").items() if row["licenses"]
    } == expected_ids
    assert expected_ids and not uses_python_worker(result_df)


@pytest.mark.parametrize(
    "text", ["too short", "far too long " * 20_000], ids=["short", "long"]
)
def test_rejects_templates_with_invalid_length(spark, text):
    with pytest.raises(ValueError, match="templates"):
        licenses.scan_licenses(
            create_documents_df(spark, []), [LicenseTemplate("X", "permissive", text)]
        )
