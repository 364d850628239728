"""Tests for secret detection and redaction. All credentials here are fake."""

import pytest

from fitloom.llm.secret_scan import find_secrets, redact_secrets
from fitloom.llm.secret_scan.scan import detect_secrets_in_text
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

SECRET_VALUE = "t0p!Qz81#kLm"
SYNTAX_TEMPLATES = [
    'db_password = "{}"',
    "It's said that they'd set clientSecret='{}' once.",
    'const apiKey: string = "{}";',
    'pwd := "{}"',
    '{{"user": "jo", "access_key": "{}"}}',
    "array('passphrase' => '{}')",
    "export SIGNING_KEY={}",
    "database:\n  pass: {}\n  port: 5432",
    'os.environ["AUTH"] = "{}"',
    "<password>{}</password>",
    '<add key="ApiKey" value="{}"/>',
    "- name: DB_PWD\n  value: {}",
    '#define PRIVATE_KEY "{}"',
    "define('DB_PASS', '{}');",
    "login(user='jo', pwd='{}')",
    "tool --credentials={} --verbose",
    'dsn = "Server=db;Pwd={};Timeout=5"',
    'private_key = """{}"""',
]
DATA_FLOW_TEMPLATES = [
    'a = "{}"\nb = a\nself.pwd = b',
    'a = "older-Value-1"; a = "{}"; pwd = a; a = "newer-Value-2"',
    'pwd = backup = "{}"',
    "A={}\nPWD=${{A}}",
    'A={}\nPWD="$A"',
    'a = "{}"\nauth = f"{{a}}"',
    "base: &shared {}\npwd: *shared",
]
NON_SECRET_TEXTS = [
    "The secret: nobody knows. A token of thanks: flowers.",
    'password = input("Your password, please")',
    'password = os.environ["DB_PASSWORD"]',
    'password_file = "/run/secrets/db-1"',
    'author = "J0-Example-1984"',
    'tokenizer = "byte-level-50k"',
    'pwd = "<your password>"',
    'pwd = "Please enter it again"',
    "pwd = ${FROM_THE_VAULT}",
    'pwd == "t0p!Qz81#kLm"',
    'a = "t0p!Qz81#kLm"; a = load(); pwd = a',
    'pwd = "00000000000"',
    'pwd = "a1"',
]


def extract_secrets(text, *kinds):
    return [
        text[s.start : s.end] for s in detect_secrets_in_text(text) if s.kind in kinds
    ]


@pytest.mark.parametrize("template", SYNTAX_TEMPLATES + DATA_FLOW_TEMPLATES)
def test_detects_literal_assigned_to_sensitive_name(template):
    assert extract_secrets(template.format(SECRET_VALUE), "literal") == [SECRET_VALUE]


@pytest.mark.parametrize("text", NON_SECRET_TEXTS)
def test_ignores_non_secret_literals(text):
    assert extract_secrets(text, "literal") == []


def test_detects_secret_concatenated_from_short_literals():
    text = 'a = "Qz8"\nb = a + "1#k"\nmy_secret = b + "Lm0" "7x"'
    assert extract_secrets(text, "literal") == ["Qz8", "1#k", "Lm0", "7x"]
    assert {secret.target for secret in detect_secrets_in_text(text)} == {"my_secret"}


def test_repeated_self_concatenation_avoids_exponential_growth():
    assert extract_secrets(
        f'a = "{SECRET_VALUE}"\n' + "a = a + a\n" * 5000 + "pwd = a", "literal"
    ) == [SECRET_VALUE]


def test_long_assignment_chain_is_scanned_once():
    assert extract_secrets(
        "a=" * 200_000 + f"define('PWD', '{SECRET_VALUE}')", "literal"
    ) == [SECRET_VALUE]


def test_known_patterns_require_minimum_length():
    matching = ["Api_Key' : 'abcd1234", "AKIA" + "B" * 12, "c" * 32]
    non_matching = [
        "token=abcd123",
        "AKIA" + "B" * 11,
        "c" * 31,
        "toKen=abcd1234".replace("K", "\u212a"),
    ]
    assert (
        extract_secrets(" 🙂 ".join(non_matching + matching), "assign", "access", "hex")
        == matching
    )


def test_redaction_covers_all_syntaxes_and_merges_overlapping_spans(spark):
    texts = [
        template.format(SECRET_VALUE)
        for template in SYNTAX_TEMPLATES + DATA_FLOW_TEMPLATES
    ]
    docs = documents(spark, [*texts, f'é token = "{"ab12c" * 8}" é'])
    rows = collect_sorted(redact_secrets(docs, mask="#"))
    assert [row.text for row in rows] == [
        *(text.replace(SECRET_VALUE, "#") for text in texts),
        'é #" é',
    ]


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "secrets", "_redacted"
    )
    findings = collect_sorted(find_secrets(docs))
    assert [row.secrets for row in findings] == [[]] * 9 + [
        [("hex", 0, 50_000, None, 1.0)],
        [],
    ]
    redacted = collect_sorted(redact_secrets(docs))
    assert [row.text for row in redacted] == [
        *EDGE_CASE_TEXTS[:9],
        "[REDACTED]",
        EDGE_CASE_TEXTS[10],
    ]
    assert_conflicting_columns_preserved(findings + redacted)
