import random
import re

from offerlens.llm.private import find_private, luhn, mod97, spans

PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 13 <= len(re.sub(r"\D", "", s)) <= 19 and luhn(re.sub(r"\D", "", s))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 9 <= len(re.sub(r"\D", "", s)) <= 15),
}


def base(text):
    return [(kind, *m.span()) for kind, (pattern, right) in PLAIN.items() for m in re.finditer(pattern, text)
            if right(m[0])]


def test_base_spans_equal_the_plain_patterns():
    draw = random.Random(5)  # all addresses and numbers here are made up
    parts = ["a.b@c-d.example", "@x.y", "a@b@c.d", "x@y..z", "10.0.0.255", "1.2.3.4.5", "1.2.3.999", "0001.2.3.4",
             "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (555) 010-0100", "+1", "+1 ((", "é@ü.de", "1", " ", "-",
             ".", "+", "@", "a", "é\n", "7" * 30, "4242424242424242"]
    for _ in range(4000):
        text = "".join(draw.choices(parts, k=draw.randrange(1, 8)))
        found = [s[:3] for s in spans(text) if s[0] in PLAIN]
        assert found == base(text), text


def test_checksums_and_context():
    assert luhn("4111111111111111") and not luhn("4111111111111112")
    assert mod97("GB82WEST12345698765432") and not mod97("GB82WEST12345698765433")
    assert [s[0] for s in spans("to GB82 WEST 1234 5698 7654 32 now")] == ["iban"]
    assert spans("part 123-45-6789") == [] and [s[0] for s in spans("her SSN 123-45-6789")] == ["social_security"]
    plain, near = spans("at 10.1.2.3"), spans("server 10.1.2.3")
    assert plain[0][3] < near[0][3] <= 1


def test_account_numbers_end_before_what_follows():
    account, other = "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"  # the usual made-up examples
    found = lambda text: [text[start:end] for kind, start, end, _ in spans(text) if kind == "iban"]
    for after in ("", " BIC", " BIC WESTGB22", " 100 EUR", " 7", ".", " A B C D E F G H I J K L"):
        assert found(f"to {account}{after}") == [account], after
    assert found(f"{account} {other} AB12 {account}") == [account, other, account]
    assert found(account.replace(" ", "") + " 100") == [account.replace(" ", "")]
    assert found(account.replace(" ", "") + "x") == found(f"x{account}") == []


def test_odd_rows(spark, rows):
    texts = [None, "", "x" * 200_000 + " a@b.example", "a@b.example", "a@b.example"]
    found = find_private(rows(*texts, doc_id=[1, 2, 3, 4, 4], spans=[0] * 5)).collect()
    assert sorted((r.doc_id, len(r.spans)) for r in found) == [(1, 0), (2, 0), (3, 1), (4, 1), (4, 1)]
    assert find_private(rows("a").limit(0)).collect() == []
