"""Test credential detection against a brute-force scanner. All keys, passwords and hosts here are fake."""

import hashlib
import random
import re

import pytest

from quotemill.llm import queries
from quotemill.llm.credentials import (
    MASK,
    SECRET,
    WEAK_RULES,
    find_credentials,
    mask_credentials,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    collect_by_id,
    make_document,
    get_executed_plan,
    make_df,
    read_table_rows,
    make_documents_df,
    write_table,
)
from tests.support import collect_sorted_rows

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_SECRET_KEY = "MadeUp0Key1For2This3Test4Only5xyzXYZ+/ab"
FAKE_HEX_TOKEN = "0123456789abcdef01234567"

ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
FRAGMENTS = [
    *(
        FAKE_ACCESS_KEY,
        FAKE_ACCESS_KEY[:-1],
        FAKE_SECRET_KEY,
        FAKE_HEX_TOKEN,
        FAKE_HEX_TOKEN[:-1],
        FAKE_HEX_TOKEN.upper(),
        "AKIA",
    ),
    *(
        "token=",
        "token",
        "Api_Key: '",
        'SECRET" = ',
        "paſſword=",
        "pwd=",
        "user=",
        "host: ",
        "abcdef",
        "x9!",
        ":",
        "=",
    ),
    *(
        "db://ann:pw1@db.invalid:5432/x",
        "https://a.invalid/",
        "\n",
        "\n\n",
        "\n[other]\n",
        " ",
        " ",
        "😀é",
        "z " * 12,
    ),
]


def find_strong_spans(text):
    matches = [
        ("assign", SECRET, match)
        for match in ASSIGNMENT_PATTERN.finditer(text)
        if len(match[2]) >= 6
    ]
    matches += [
        ("access", "identifier", match)
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    matches += [
        ("hex", SECRET, match)
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(
        ((kind, role, *match.span()) for kind, role, match in matches),
        key=lambda span: span[2],
    )


def find_all_spans(text, max_distance):
    strong_spans = find_strong_spans(text)
    weak_spans = [
        (rule.kind, rule.role, *match.span())
        for rule in WEAK_RULES
        for match in re.finditer(rule.pattern, text, re.ASCII)
        if re.search(rule.confirm, match[0])
        and not any(
            start <= match.start() and match.end() <= end
            for *_, start, end in strong_spans
        )
    ]
    scope_boundaries = [
        match.start() for match in re.finditer(r"\n *(?=\n|\[\w+\] *\n)", text)
    ]

    def is_credential_pair(span, other):
        same_scope = sum(offset <= span[2] for offset in scope_boundaries) == sum(
            offset <= other[2] for offset in scope_boundaries
        )
        is_near = (
            other[2] - span[3] <= max_distance and span[2] - other[3] <= max_distance
        )
        return same_scope and is_near and (span[1] == SECRET) != (other[1] == SECRET)

    return strong_spans + [
        span
        for span in weak_spans
        if any(is_credential_pair(span, other) for other in strong_spans + weak_spans)
    ]


@pytest.fixture(scope="module")
def jumbled():
    rng = random.Random(1)
    return [
        None,
        "",
        *("".join(rng.choices(FRAGMENTS, k=rng.randint(1, 40))) for _ in range(400)),
    ]


def test_spans_match_brute_force_scan(spark, jumbled):
    spans_df = find_credentials(make_documents_df(spark, jumbled), reach=20)
    expected = [
        (doc_id, kind, start, end)
        for doc_id, text in enumerate(jumbled)
        for kind, _, start, end in find_all_spans(text or "", 20)
    ]
    assert collect_sorted_rows(spans_df, "doc_id", "kind", "start", "end") == sorted(
        expected
    )
    assert {kind for _, kind, *_ in expected} > {rule.kind for rule in WEAK_RULES}


def test_secret_scan_counts_and_hashes_strong_spans_per_document(
    spark, generated, jumbled, tmp_path
):
    texts = [
        *jumbled,
        "token=token:abcdefg",
        *(row["text"] for row in read_table_rows(generated, "documents")),
    ]
    texts += [
        f"{'😀 ' * word_count}{FAKE_ACCESS_KEY}" for word_count in (*range(12), 500_000)
    ]
    data_dir = write_table(
        tmp_path,
        "documents",
        DOCUMENTS_SCHEMA,
        [make_document(*row) for row in enumerate(texts)],
    )
    result_df = queries.secret_scan(spark, data_dir)
    rows_by_id = collect_by_id(result_df)
    assert len(rows_by_id) == len(texts) and not re.search(
        "Python|Arrow|Pandas", get_executed_plan(result_df)
    )
    for doc_id, text in enumerate(texts):
        row, spans = rows_by_id[doc_id], find_strong_spans(text or "")
        labels = [f"{kind}:{start}:{end}" for kind, _, start, end in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(labels).encode()).hexdigest()
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert [label for label in row.spans.split(",") if label in labels] == labels
        assert row.n_linked == len(find_all_spans(text or "", 200)) - len(spans)


def test_masks_weak_candidate_only_near_complementary_span(spark):
    cases = {
        f"{FAKE_ACCESS_KEY} {FAKE_SECRET_KEY}": f"{MASK} {MASK}",
        "user=ann\npwd=x9! done": f"{MASK}\n{MASK} done",
        "😀 db://ann:pw1@db.invalid:5432/sales": f"😀 {MASK}/sales",
        f"{FAKE_ACCESS_KEY}\n\n{FAKE_SECRET_KEY}": f"{MASK}\n\n{FAKE_SECRET_KEY}",
        f'é token = "{FAKE_HEX_TOKEN}".': f'é {MASK}".',
        f"user=ann{' ' * 200}pin=123": f"{MASK}{' ' * 200}{MASK}",
    }
    unchanged_texts = [
        FAKE_SECRET_KEY,
        "user=ann host=db.invalid",
        f"user=ann{' ' * 201}pin=123",
        "user=ann\n[b]\npin=123",
        "",
        None,
    ]
    docs_df = make_documents_df(spark, [*cases, *unchanged_texts])
    masked_df = mask_credentials(docs_df)
    assert masked_df.columns == docs_df.columns
    assert [text for _, text in collect_sorted_rows(masked_df, "doc_id", "text")] == [
        *cases.values(),
        *unchanged_texts,
    ]


def test_masking_handles_null_ids_duplicate_rows_and_many_spans(spark):
    rows = [
        (None, f"a {FAKE_HEX_TOKEN}"),
        (None, f"zz {FAKE_HEX_TOKEN}"),
        (1, FAKE_HEX_TOKEN),
        (1, FAKE_HEX_TOKEN),
        (2, "user=ann pin=123 é " * 20_000),
    ]
    docs_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, None, None, None) for row in rows]
    )
    assert collect_sorted_rows(mask_credentials(docs_df), "doc_id", "text") == [
        (None, f"a {MASK}"),
        (None, f"zz {MASK}"),
        (1, MASK),
        (1, MASK),
        (2, f"{MASK} {MASK} é " * 20_000),
    ]
