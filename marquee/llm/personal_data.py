"""Finding personal data in texts by expanding anchors.

One Aho-Corasick pass finds the characters and words that personal data hang
on: at-signs, digits, plus signs, link schemes, identifier cues.  From each
anchor a small parser expands to the boundaries of the value and validates it.
Every parser reads a stretch of text once, so time stays linear in the text
whatever it holds.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import text_pieces

KINDS = ("email", "ip", "card", "phone", "link", "account")
CORE_KINDS = KINDS[:4]

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_DIGITS = re.compile(r"[0-9]++")
_IP = re.compile(r"([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_CONTACT = re.compile(r"[^\s<>\"']{3,}+")
_LOGIN = re.compile(r"[^\s<>\"'/@:]++(?::[^\s<>\"'/@]*+)?@[A-Za-z0-9.-]++")
_ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|nr\.?|id))?[ :=#]{0,3}((?:[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
                      r"|[A-Z]{0,2}[0-9][0-9-]{4,20}[0-9]))(?![A-Za-z0-9])")

CONTACT_SCHEMES = ("mailto:", "tel:", "sip:")
LOGIN_SCHEMES = ("http://", "https://", "ftp://")
ACCOUNT_CUES = ("account", "acct", "iban", "ssn", "passport")


@lru_cache(maxsize=1)
def _anchors():
    import ahocorasick

    found = ahocorasick.Automaton()
    for sign in "@+0123456789":
        found.add_word(sign, (sign if sign in "@+" else "digit", 1))
    for kind, words in (("contact", CONTACT_SCHEMES), ("login", LOGIN_SCHEMES), ("account", ACCOUNT_CUES)):
        for word in words:
            for form in (word, word.upper(), word.capitalize()):
                found.add_word(form, (kind, len(word)))
    found.make_automaton()
    return found


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    odd = sum(map(int, digits[-1::-2]))
    return (odd + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def valid_account(value: str) -> bool:
    """An international account number must pass its checksum; others need six digits."""
    plain = value.replace(" ", "").replace("-", "")
    if re.match(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{8}", plain):
        return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    return sum(c.isdigit() for c in plain) >= 6


def find_personal_data(text: str) -> dict[str, list[tuple[int, int]]]:
    """Spans of each kind in code points, end exclusive, in order and not overlapping within a kind."""
    spans: dict[str, list[tuple[int, int]]] = {kind: [] for kind in KINDS}
    done = dict.fromkeys(KINDS, 0)
    last_at = 0

    def add(kind: str, begin: int, end: int, valid: bool) -> None:
        done[kind] = end
        if valid:
            spans[kind].append((begin, end))

    for end, (anchor, width) in _anchors().iter(text):
        at = end - width + 1
        if anchor == "digit":
            if at >= done["ip"]:
                if m := _IP.match(text, at):
                    add("ip", *m.span(), all(len(n) < 4 and int(n or "0") <= 255 for n in (g.lstrip("0") for g in m.groups())))
                else:
                    done["ip"] = _DIGITS.match(text, at).end()
            if at >= done["card"]:
                if m := _CARD.match(text, at):
                    digits = m[0].replace(" ", "").replace("-", "")
                    add("card", *m.span(), 13 <= len(digits) <= 19 and passes_luhn(digits))
                else:
                    done["card"] = at + 1
        elif anchor == "@":
            floor = max(done["email"], last_at)
            begin = floor + len(text[floor:at].rstrip(_LOCAL))
            last_at = at + 1
            if begin < at and (m := _DOMAIN.match(text, at + 1)):
                add("email", begin, m.end(), True)
        elif anchor == "+":
            if at >= done["phone"] and (m := _PHONE.match(text, at)):
                add("phone", *m.span(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "account":
            if at >= done["account"] and (m := _ACCOUNT.match(text, end + 1)):
                add("account", *m.span(1), valid_account(m[1]))
        elif at >= done["link"]:
            if m := (_CONTACT if anchor == "contact" else _LOGIN).match(text, end + 1):
                add("link", at, m.end(), anchor == "login" or any(c in "@0123456789" for c in m[0]))
    return spans


def _listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...]) -> str:
    return ",".join(f"{kind}:{a}:{b}" for kind in kinds for a, b in spans[kind])


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in text_pieces(batches, 1):
        found = [find_personal_data(text or "") for text in piece.column(1).to_pylist()]
        counts = [pa.array([len(x[kind]) for x in found], pa.int64()) for kind in KINDS]
        core = [hashlib.sha256(_listed(x, CORE_KINDS).encode()).hexdigest() for x in found]
        yield pa.RecordBatch.from_arrays(
            [piece.column(0), *counts, pa.array(core, pa.string()), pa.array([_listed(x, KINDS) for x in found], pa.string())],
            ["doc_id", *(f"n_{kind}" for kind in KINDS), "core_sha256", "spans"])


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Personal data of every text: counts per kind and all spans.

    Kinds are e-mail addresses, IPv4 addresses, payment cards, international
    phone numbers, links that name a person or carry a login, and account
    numbers after a cue word.  ``spans`` lists ``kind:start:end`` by kind, then
    start, in code points; ``core_sha256`` is a digest of the first four kinds.
    Null and empty texts have no spans; repeated rows are scanned each on their
    own; other columns are not read.
    """
    schema = f"doc_id long, {', '.join(f'n_{kind} long' for kind in KINDS)}, core_sha256 string, spans string"
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col)).mapInArrow(_scan, schema)
