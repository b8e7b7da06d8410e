# All addresses, numbers and secrets in this file are made up for the tests.
import re

from pyspark.sql import functions as F

from ratingflow.llm.personal_data import estimate, find_personal_data, redact

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def valid(kind, span):
    digits = re.sub("[^0-9]", "", span)
    luhn = sum(int(d) if i % 2 == 0 else 2 * int(d) - 9 * (d > "4")
               for i, d in enumerate(digits[::-1])) % 10 == 0
    return {"email": True, "ip": all(int(p) <= 255 for p in span.split(".")) if kind == "ip" else False,
            "card": 13 <= len(digits) <= 19 and luhn, "phone": 9 <= len(digits) <= 15}[kind]


TEXTS = ["a@b.c_d@e.f x@y@z.w @ a@b",
         "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.01 1.2.3 99999999999999999999.1.1.1",
         "4111 1111-1111 1111 4111111111111112 12",
         "+1 (555) 010-9999 +12 +1((((( +123456789012345678", "é日😀 mail a.b+c@mail.example.com!\x01 1.1.1.1",
         "4111111111111111\x014111111111111111",
         "a" * 3_000 + " " + "1.2." * 1_000 + " " + "1 " * 3_000, "@" * 1000 + "a@" * 1000, None, ""]


def test_certain_spans_equal_plain_patterns(documents):
    got = {r.doc_id: r.spans for r in find_personal_data(documents(list(enumerate(TEXTS)))).collect()}
    for i, text in enumerate(TEXTS):
        want = [(k, m.start(), m.end()) for k, p in PATTERNS.items()
                for m in re.finditer(p, text or "") if valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in got[i] if s.certain] == want


def test_other_kinds_are_found(documents):
    text = 'set password=ab12cd34ef56 then call (555) 234-5678, ssn 219-09-9999'
    (row,) = find_personal_data(documents([(1, text)])).collect()
    assert {text[s.start:s.end] for s in row.spans} == {"password=ab12cd34ef56", "(555) 234-5678",
                                                        "219-09-9999"}


def test_long_secrets_are_redacted_to_their_end(documents):
    secret = "Ab3/x+Z9_k" * 36
    (row,) = redact(documents([(1, f"export session_token {secret[:5]} then token={secret} and go on")])).collect()
    assert row.text == f"export session_token {secret[:5]} then [LOGIN] and go on"


def test_labelers_that_agree_are_believed():
    patterns = [{"format": f, "gazetteer": f, "context": c, "count": n}
                for f, c, n in ((1, 1, 50), (1, 0, 60), (-1, 0, 200), (-1, 1, 3))]
    likely = estimate(patterns)
    assert min(likely[:2]) > 0.9 and max(likely[2:]) < 0.1


def test_redaction_keeps_everything_else(documents, odd_rows):
    rows = [*odd_rows, (20, "é write to a@example.com or +1 555 010 9999!"), (None, "ip 10.0.0.1"),
            (21, "password=a1b2c3d4e5@example.com")]
    docs = documents(rows).withColumn("spans", F.lit(7))
    got = redact(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    texts = {r.n_chars: r.text for r in got.where("doc_id is null or doc_id >= 20").collect()}
    assert texts.pop(31).startswith("[")
    assert texts == {22: "alpha beta gamma delta", 44: "é write to [EMAIL] or [PHONE]!", 11: "ip [IP]"}
    assert redact(documents([])).count() == 0
