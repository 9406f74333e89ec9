"""Test secret scanning against a Python regex reference and hand-written cases."""

import random
import re
from hashlib import sha256

import pytest

from lendspark.llm import queries, secrets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    uses_python_worker,
    read_corpus_texts,
    write_corpus,
)
from tests.support import collect_by_key, column, collect_records

# All keys, passwords and hosts in this file are fake test data.
FAKE_ACCESS_KEY = "AKIA" + "TEST0" * 4
FAKE_OPAQUE_TOKEN = "MadeUp0/" * 5
FAKE_HEX_TOKEN = "0123456789abcdef" * 2

HIGH_CONFIDENCE_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
CONTEXT_DEPENDENT_CASES = {
    f"{FAKE_ACCESS_KEY} and {FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    f"a checksum {FAKE_OPAQUE_TOKEN} on its own": [],
    f"{FAKE_ACCESS_KEY}\n\n{FAKE_OPAQUE_TOKEN}": ["access"],
    f"{FAKE_ACCESS_KEY}\n[other]\n{FAKE_OPAQUE_TOKEN}": ["access"],
    f"{FAKE_ACCESS_KEY}{' ' * 200}{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    f"{FAKE_ACCESS_KEY}{' ' * 201}{FAKE_OPAQUE_TOKEN}": ["access", "opaque"],
    f"{FAKE_OPAQUE_TOKEN}{' ' * 200}{FAKE_ACCESS_KEY}": ["opaque", "access"],
    "host=db.example.test\nuser=ann\npwd=abc": ["host", "account", "passcode"],
    "host=db.example.test user=ann": [],
    "pwd=abc and a compass: north": [],
    "token=abcdef at https://api.example.test/v1": ["assign", "url"],
    f"see https://example.test/{FAKE_OPAQUE_TOKEN}": [],
    "postgres://ann:made-up@db.example.test:5432/loans": ["userinfo"],
    "redis://:made-up@cache.example.test": ["userinfo"],
    "ssh://ann@example.test:22 and https://example.test:8080?to=ann@example.test": [],
    '["https://example.test:8080","ann@example.test"]': [],
}


def find_high_confidence_spans(text):
    spans = [
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            HIGH_CONFIDENCE_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)]


def generate_random_strings(count):
    fragments = "token PassWord api_key APIKEY secret paſſwd toKen = : \" ' abc abcdef 😀 é AKIA user=x"
    fragments = [
        *fragments.split(),
        " ",
        "  ",
        "\n",
        "\n\n",
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:19],
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:23],
        FAKE_OPAQUE_TOKEN,
    ]
    return [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(count)
    ]


@pytest.mark.parametrize("corpus", ["made", "sample"])
def test_secret_scan_matches_regex_reference(spark, tmp_path, sample, corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(300),
        "token: token : abcdefgh",
        generate_text(1, 50_000) + f" {FAKE_HEX_TOKEN}",
    ]
    folder = sample if corpus == "sample" else write_corpus(tmp_path, texts)

    result = queries.secret_scan(spark, folder)

    rows_by_id = collect_by_key(result, "doc_id")
    texts = read_corpus_texts(folder)
    assert rows_by_id.keys() == texts.keys() and not uses_python_worker(result)
    for doc_id, row in rows_by_id.items():
        expected_spans = find_high_confidence_spans(texts[doc_id])
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in HIGH_CONFIDENCE_RULES
        ] == expected_spans
        for kind in HIGH_CONFIDENCE_RULES:
            assert row[f"n_{kind}"] == sum(
                span.startswith(kind) for span in expected_spans
            )


def test_low_confidence_matches_require_complementary_match_in_scope(spark):
    rows_by_text = collect_by_key(
        secrets.find_secrets(create_documents_df(spark, list(CONTEXT_DEPENDENT_CASES))),
        "text",
    )

    assert {
        text: [s["kind"] for s in row["secrets"]] for text, row in rows_by_text.items()
    } == CONTEXT_DEPENDENT_CASES
    spans = rows_by_text["host=db.example.test\nuser=ann\npwd=abc"]["secrets"]
    assert [span["partners"] for span in spans] == [[30], [30], [0, 21]]


def test_named_secret_is_linked_to_overlapping_spans(spark):
    # Fake credentials.
    texts = [
        "jdbc:mysql://db.example.test/loans?user=ann&pwd=hunter2x",
        "pwd=hunter2x&user=ann",
    ]
    docs = create_documents_df(spark, texts)

    rows_by_id = collect_by_key(secrets.find_secrets(docs), "doc_id")

    links = [(span["kind"], span["partners"]) for span in rows_by_id[0]["secrets"]]
    assert links == [("url", [44]), ("account", [44]), ("passcode", [5, 35])]
    assert sorted(column(secrets.redact_secrets(docs), "text")) == [
        "[SECRET]",
        "jdbc:[SECRET]",
    ]


def test_distant_spans_in_same_section_are_redacted_but_not_linked(spark):
    # Fake configuration file.
    template = (
        "[default]\n{}\n# "
        + "remark " * 500
        + "\naws_secret_access_key = {}\n[other]\npin=1"
    )
    docs = create_documents_df(
        spark,
        [
            template.format(name, FAKE_OPAQUE_TOKEN)
            for name in (FAKE_ACCESS_KEY, "user=ann")
        ],
    )

    for row in collect_records(secrets.find_secrets(docs)):
        assert [span["partners"] for span in row["secrets"]] == [[], []]
    assert (
        column(secrets.redact_secrets(docs, mask="█"), "text")
        == [template.format("█", "█")] * 2
    )


def test_connection_string_credentials_are_redacted_but_excluded_from_digest(
    spark, tmp_path
):
    texts = ["amqp://ann:made:up@example.test/jobs"]

    (row,) = collect_records(queries.secret_scan(spark, write_corpus(tmp_path, texts)))
    redacted = secrets.redact_secrets(create_documents_df(spark, texts))

    assert (row["spans"], row["base_sha256"]) == ("userinfo:7:18", sha256().hexdigest())
    assert column(redacted, "text") == ["amqp://[SECRET]@example.test/jobs"]


def test_dense_credentials_are_linked_only_to_nearby_spans(spark):
    (row,) = collect_records(
        secrets.find_secrets(create_documents_df(spark, ["user=ann pwd=abc " * 3_000]))
    )

    assert len(row["secrets"]) == 6_000
    assert max(len(span["partners"]) for span in row["secrets"]) == 24


def test_redaction_masks_exactly_the_reported_spans(spark):
    rows = [
        *enumerate(
            [
                *CONTEXT_DEPENDENT_CASES,
                *generate_random_strings(100),
                FAKE_HEX_TOKEN,
                None,
                "",
            ]
        ),
        (7, FAKE_HEX_TOKEN),
        (7, FAKE_HEX_TOKEN),
        (None, FAKE_HEX_TOKEN),
    ]
    docs = create_documents_df(spark, rows)

    redacted = column(secrets.redact_secrets(docs, mask="█"), "text")

    def mask_spans(row):
        masked_offsets = {
            i for span in row["secrets"] for i in range(span["start"], span["end"])
        }
        chars = (
            "█" if i in masked_offsets else char
            for i, char in enumerate(row["text"] or "")
        )
        return row["text"] and re.sub("█+", "█", "".join(chars))

    expected = map(mask_spans, collect_records(secrets.find_secrets(docs)))
    assert (
        sorted(redacted, key=repr) == sorted(expected, key=repr)
        and redacted.count("█") == 4
    )


def test_detector_prefilters_have_no_false_negatives(spark):
    fragments = [
        "Token",
        "pwd",
        ":",
        "=",
        " ",
        '"',
        "abcdef",
        "db://",
        "me:pw@",
        FAKE_ACCESS_KEY,
        FAKE_HEX_TOKEN,
        FAKE_OPAQUE_TOKEN,
    ]
    texts = [
        "".join(random.Random(n).choices(fragments, k=n % 7)) for n in range(2_000)
    ]
    docs = create_documents_df(spark, texts)

    for detector in secrets.DETECTORS:
        matching_ids = column(docs.where(docs.text.rlike(detector.pattern)), "doc_id")
        assert (
            column(docs.where(detector.occurs_in(docs.text)), "doc_id") == matching_ids
        )
        assert matching_ids or detector.clues == ("",)
