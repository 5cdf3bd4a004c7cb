"""Format-preserving pseudonyms for personal data in text.

Card and bank account numbers, telephone and social security numbers, dates,
e-mail and IP addresses are found by pattern and checked (Luhn and mod-97 check
digits, calendar, ranges). Where the longest match fails its check, as a card
number with its security code does, shorter values and other kinds are tried in
its place. A keyed Feistel network then permutes the values of
each format among themselves. Equal values get equal pseudonyms in every
document, different values different ones, and a pseudonym is valid in turn.

A permutation of few values leaves some in place: about one in 26 mailbox names
of a single letter keeps its letter. Whoever knows the key can reverse the
pseudonyms, so it must be secret.
"""

from __future__ import annotations

import hashlib
import re
import secrets
import warnings
from collections.abc import Iterator
from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.storage import unused
from tabspark.sources.tables import read_table

_EDGE, _END = r"(?<![\w.@+-])", r"(?![\w@]|[.-]\w)"
_PATTERNS = {
    "email": r"(?<![\w.+%@-])[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}",
    "iban": rf"{_EDGE}[A-Z]{{2}}\d{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?{_END}",
    "date": rf"{_EDGE}(?:\d{{4}}-\d{{2}}-\d{{2}}|\d{{2}}[./]\d{{2}}[./]\d{{4}})(?:{_END}|(?=T\d{{2}}))",
    "ip": rf"{_EDGE}\d{{1,3}}(?:\.\d{{1,3}}){{3}}{_END}",
    "ssn": rf"{_EDGE}\d{{3}}-\d{{2}}-\d{{4}}{_END}",
    "card": rf"{_EDGE}\d(?:[ -]?\d){{12,18}}{_END}",
    "phone": r"(?<![\w.@+-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]?\d{3,4}" + _END + r"|(?<![\w.@+-])\+\d{1,3}(?:[ .-]?\d){7,12}" + _END,
}
_ANY = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern in _PATTERNS.items()))
_EACH = {kind: re.compile(pattern) for kind, pattern in _PATTERNS.items()}
#: A card number of the usual length, also straight after other numbers.
_USUAL_CARD = re.compile(r"(?<![^\W_])\d(?:[ -]?\d){15}(?![^\W_])")
_MAYBE = re.compile(r"[@\d]")
KINDS = tuple(_PATTERNS)
KEY_CONF = "corpus.pseudonym.key"

_FIRST_DAY, _DAYS = date(1900, 1, 1), (date(2100, 1, 1) - date(1900, 1, 1)).days
#: Country calling codes of one and two digits; all others have three.
_SHORT_CALLING_CODES = "1 7 20 27 30 31 32 33 34 36 39 40 41 43 44 45 46 47 48 49 51 52 53 54 55 56 57 58 60 61 62 63 64 65 66 81 82 84 86 90 91 92 93 94 95 98".split()
_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def permute(value: int, size: int, key: bytes) -> int:
    """A keyed permutation of the whole numbers below ``size``: Feistel rounds on two halves, repeated until in range."""
    half = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for step in range(8):
            mixed = hashlib.blake2b(right.to_bytes(half // 8 + 1, "big") + bytes([step]), key=key).digest()
            left, right = right, left ^ (int.from_bytes(mixed, "big") & mask)
        value = left << half | right
        if value < size:
            return value


def _permute_text(text: str, key: bytes) -> str:
    """Permute the digits and ASCII letters of ``text``; each stays of its kind and everything else in place."""
    own = [next((a for a in _ALPHABETS if c in a), None) for c in text]
    value, size = 0, 1
    for c, alphabet in zip(text, own, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(c), size * len(alphabet)
    value = permute(value, size, key) if size > 1 else 0
    out = list(text)
    for i in range(len(text) - 1, -1, -1):
        if own[i]:
            value, at = divmod(value, len(own[i]))
            out[i] = own[i][at]
    return "".join(out)


def _luhn_digit(digits: str) -> str:
    doubled = [int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits))]
    return str(-sum(d // 10 + d % 10 for d in doubled) % 10)


def _iban_check(country: str, body: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in body + country + '00')) % 97:02d}"


def _refill(shape: str, characters: str) -> str:
    """``shape`` with its letters and digits replaced in turn, separators kept."""
    rest = iter(characters)
    return "".join(next(rest) if c.isalnum() else c for c in shape)


def _other_date(text: str, key: bytes) -> str | None:
    """Another date in the same notation; None if the text is no date from 1900 to 2099.

    ``05/23/1987`` can only have its month first, ``03/05/1987`` is read with
    its day first. Days after the twelfth stay so, which keeps both apart.
    """
    year_first, month_first = text[4] == "-", False
    year, month, day = map(int, (text[:4], text[5:7], text[8:]) if year_first else (text[6:], text[3:5], text[:2]))
    if not year_first and month > 12:
        month, day, month_first = day, month, True
    try:
        number = (date(year, month, day) - _FIRST_DAY).days
    except ValueError:
        return None
    if not 0 <= number < _DAYS:
        return None
    new = None
    while new is None or (new.day > 12) != (day > 12):
        number = permute(number, _DAYS, key)
        new = _FIRST_DAY + timedelta(days=number)
    if year_first:
        return new.isoformat()
    first, second = (new.month, new.day) if month_first else (new.day, new.month)
    return f"{first:02d}{text[2]}{second:02d}{text[5]}{new.year}"


def _pseudonym(kind: str, text: str, key: bytes) -> str | None:
    """The pseudonym of a found value, in the script of its digits; None if it fails its check."""
    foreign = next((c for c in text if c.isdecimal() and not c.isascii()), None)
    if foreign is None:
        return _ascii_pseudonym(kind, text, key)
    new = _ascii_pseudonym(kind, "".join(str(int(c)) if c.isdecimal() else c for c in text), key)
    zero = ord(foreign) - int(foreign)
    return new and "".join(chr(zero + int(c)) if c.isdecimal() else c for c in new)


def _ascii_pseudonym(kind: str, text: str, key: bytes) -> str | None:
    key = hashlib.blake2b(kind.encode(), key=key).digest()
    plain = "".join(c for c in text if c.isalnum())
    if kind == "email":
        name, domain = text.split("@")
        return f"{_permute_text(name.lower(), key)}@{domain}"
    if kind == "iban":
        if not 15 <= len(plain) <= 34 or _iban_check(plain[:2], plain[4:]) != plain[2:4]:
            return None
        body = _permute_text(plain[4:], key)
        return _refill(text, plain[:2] + _iban_check(plain[:2], body) + body)
    if kind == "date":
        return _other_date(text, key)
    if kind == "ip":
        parts = [int(p) for p in text.split(".")]
        if max(parts) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key).to_bytes(4, "big")))
    if kind == "card":
        if _luhn_digit(plain[:-1]) != plain[-1] or len(set(plain)) == 1:
            return None
        body = _permute_text(plain[:-1], key)
        return _refill(text, body + _luhn_digit(body))
    if kind == "phone":
        if not 9 <= len(plain) <= 15:
            return None
        kept = next((n for n in (1, 2) if plain[:n] in _SHORT_CALLING_CODES), 3) if text[0] == "+" else 0
        return _refill(text, plain[:kept] + _permute_text(plain[kept:], key))
    return _refill(text, _permute_text(plain, key))


def _usual_card(text: str, start: int, end: int) -> re.Match | None:
    """The first valid card number of 16 digits that starts within a stretch of text."""
    while (card := _USUAL_CARD.search(text, start, end + 32)) and card.start() < end:
        plain = re.sub(r"\D", "", card[0])
        if _luhn_digit(plain[:-1]) == plain[-1] and len(set(plain)) > 1:
            return card
        start = card.start() + 1
    return None


def _in_list(text: str, start: int, end: int) -> bool:
    """Whether what looks like a telephone number is a part of a list of numbers, such as ``100 200 300 400``."""
    groups = text[start:end].split(" ")
    size = len(groups[0])
    if not all(g.isdecimal() and len(g) == size for g in groups):
        return False
    before, after = re.search(r"(?<!\d)(\d+) $", text[max(0, start - 8) : start]), re.match(r" (\d+)", text[end : end + 8])
    return size > 3 or any(beside and len(beside[1]) == size for beside in (before, after))


def _checked(match: re.Match, key: bytes) -> tuple[str, int, int, str] | None:
    """Kind, start, end and pseudonym of the first value in a match that passes its check.

    The match may hold more than the value, such as an expiry date or a security
    code beside a card number. Valid card numbers of 16 digits therefore come
    before longer or overlapping ones, then each kind with its longest value first.
    """
    text, start, first = match.string, match.start(), match.lastgroup
    card = _usual_card(text, start, match.end()) if first == "card" else None
    limit = card.start() if card else len(text)
    for kind in (first, *(k for k in KINDS if k != first)):
        longest = _EACH[kind].match(text, start) if limit > start else None
        if not longest:
            continue
        for end in range(longest.end(), start, -1):
            if end <= limit and (end == longest.end() or text[end] in " -" and _EACH[kind].fullmatch(text, start, end)):
                new = None if kind == "phone" and _in_list(text, start, end) else _pseudonym(kind, text[start:end], key)
                if new is not None:
                    return kind, start, end, new
    card = card or (_usual_card(text, start, match.end()) if first == "iban" else None)
    return ("card", *card.span(), _pseudonym("card", card[0], key)) if card else None


def pseudonymise(text: str | None, key: bytes) -> tuple[str | None, dict[str, int]]:
    """The text with pseudonyms for its personal data, and how many values of each kind were replaced."""
    counts: dict[str, int] = {}
    if not text or not _MAYBE.search(text):
        return text, counts
    parts, done, at = [], 0, 0
    while match := _ANY.search(text, at):
        found = _checked(match, key)
        if found:
            kind, start, end, new = found
            parts += text[done:start], new
            done = at = end
            counts[kind] = counts.get(kind, 0) + 1
        else:
            # Another number may start within a row of numbers that is no card.
            at = match.start() + 1 if match.lastgroup == "card" else match.end()
    return "".join([*parts, text[done:]]), counts


def pseudonymised(text: Column, key: str) -> Column:
    """A struct of the new ``text`` and the number of values replaced per kind; null text stays null."""
    secret = hashlib.blake2b(key.encode()).digest()
    kinds = pa.struct([("text", pa.string()), *((k, pa.int32()) for k in KINDS)])

    @F.arrow_udf(f"struct<text:string,{','.join(f'{k}:int' for k in KINDS)}>")
    def replaced(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows = (pseudonymise(t.as_py(), secret) for t in texts)
            yield pa.array([{"text": new, **{k: counts.get(k, 0) for k in KINDS}} for new, counts in rows], type=kinds)

    return replaced(text.cast("string"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with pseudonyms in its texts; rows, order of columns and all other values stay.

    An ``n_chars`` column of the same table follows the new text's length.
    """
    changed = unused(docs, "changed")
    new = docs.withColumn(changed, pseudonymised(F.col(text_col), key)["text"])
    lengths = {"n_chars": F.coalesce(F.length(changed).cast(docs.schema["n_chars"].dataType), F.col("n_chars"))} if "n_chars" in docs.columns else {}
    values = {text_col: F.col(changed), **lengths}
    return new.select(*[values.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns])


def session_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``corpus.pseudonym.key``.

    Without one, a random key is set for the session, with a warning: its
    pseudonyms can't be reversed, but don't link to those of other sessions.
    """
    key = spark.conf.get(KEY_CONF, None)
    if not key:
        warnings.warn(f"{KEY_CONF} is not set: pseudonyms are linked within this session only", stacklevel=2)
        key = secrets.token_hex(32)
        spark.conf.set(KEY_CONF, key)
    return key


def document_pseudonyms(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The ``documents`` with pseudonyms for personal data, and how many values of each kind were replaced.

    Without a ``key`` the session's own is used (see ``session_key``).
    """
    key = key or session_key(spark)
    docs = read_table(spark, folder, "documents")
    new = docs.select("doc_id", pseudonymised(F.col("text"), key).alias("new"))
    return new.select("doc_id", "new.text", *[F.col(f"new.{k}").alias(f"n_{k}") for k in KINDS])
